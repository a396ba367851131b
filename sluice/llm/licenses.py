"""License notices in texts, by phrases and by an exact set-similarity join.

Two ways find a license:

* a phrase: its words stand one after another anywhere in the text;
* a notice: a run of consecutive words holds at least ``threshold`` of the
  different words of a license template, in any order, and all of those that
  tell the license from others (NAMES).  Line breaks do not matter.  A run
  has at most ROOM times as many words as the template, which leaves space for
  comment signs and markup inside a notice.  It ends before a word that makes
  the notice one of another license (QUALIFIERS), unless the template has it:
  "Attribution-NonCommercial" is no plain attribution license.  As order does not
  count, such a word close behind a whole notice gives both labels.

Texts are cut into blocks that overlap by the longest run, so each run lies
whole in a block.  The join of blocks and templates compares few pairs and
misses none.  Words are ordered from rare to frequent over all blocks.  A block
that holds enough of a template must hold one of its rarest words, so only these
are looked up.  Blocks with too few words, and places from which too few words
remain, are left out before the sets are compared.  The runs inside a block are
looked at last.

Everything here is Spark SQL expressions.  The templates are a parameter and
travel with the query.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.decontaminate import LOWER, UPPER, WORD, once
from sluice.llm.tables import content_key, stored

ROOM = 2
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Conditions that Creative Commons licenses add to attribution, short and in full.
CONDITIONS = {"nc": "noncommercial", "nd": "noderivatives", "sa": "sharealike"}
#: Usual notices of common licenses, as (label, words).
TEMPLATES = [
    ("agpl", "licensed under the gnu affero general public license version 3"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms "
             "of the gnu affero general public license as published by the free software foundation"),
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or "
            "neighboring rights to this work"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms "
            "of the gnu general public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or "
            "without fee is hereby granted provided that the above copyright notice and this "
            "permission notice appear in all copies"),
    ("lgpl", "licensed under the gnu lesser general public license version 3"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms "
             "of the gnu lesser general public license as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("mit", "released under the mit license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
for _short in ([], ["nc"], ["nd"], ["sa"], ["nc", "nd"], ["nc", "sa"]):
    _label, _full = "-".join(["cc-by", *_short]), [CONDITIONS[x] for x in _short]
    TEMPLATES += [
        (_label, " ".join(["licensed under cc by", *_short, "4 0"])),
        (_label, " ".join(["this work is licensed under a creative commons attribution", *_full,
                           "4 0 international license"]))]
#: Words that turn the notice of one license into that of another.
QUALIFIERS = ["affero", "lesser", "noderivs", *CONDITIONS, *CONDITIONS.values()]
#: Words that tell a license from others with similar notices.
NAMES = ["apache", "associated", "attribution", "cc", "commons", "creative", "gnu", "mit", "mozilla",
         "waived", "with", *QUALIFIERS]


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _places(words: Column, phrase: str, label: str) -> Column:
    """Word numbers at which a phrase starts, with its label."""
    parts = phrase.split(" ")
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: reduce(
        and_, [F.get(words, i + k) == part for k, part in enumerate(parts)]))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8,
                  row_id: str = "doc_id", text: str = "text",
                  names: list[str] = NAMES, qualifiers: list[str] = QUALIFIERS) -> DataFrame:
    """License labels of every text.

    Returns one row per distinct pair of id and text: ``_id``, ``n`` (how many
    rows share it), ``n_words``, ``places`` (starts of phrases, as word number
    and label), ``notices`` (sorted labels of the templates found) and ``score``
    (1 with a phrase, else the largest share of a template found, or 0).  Null
    texts have no words.
    """
    sets = [(label, sorted(set(words.split(" ")))) for label, words in templates]
    known = sorted({word for _, words in sets for word in words} | set(qualifiers))
    longest = [ROOM * len(words.split(" ")) for _, words in templates]
    step = max(longest)
    need = [math.ceil(threshold * len(words) - 1e-9) for _, words in sets]
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    rows = docs.select(content_key(row_id, text).alias("_key"), F.col(row_id).alias("_id"),
                       lowered.alias("text"))
    split = once(rows, all=F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    # Texts that lack the last word of each phrase need no search.
    ends = sorted({phrase.split(" ")[-1] for phrase in phrases})
    maybe = reduce(lambda a, b: a | b, [F.contains(F.col("text"), F.lit(end)) for end in ends])
    split = once(split, words=F.when(maybe, F.col("all")))
    none = F.expr("cast(array() as array<struct<at:int,label:string>>)")
    some = F.size("words") > 0
    places = F.when(some, F.concat(*(_places(F.col("words"), p, label)
                                     for p, label in phrases.items())))
    last = F.greatest(F.lit(0), F.floor((F.size("all") - 1) / step).cast("int") - 1)
    blocks = F.filter(
        F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("all", i * step + 1, 2 * step)),
        lambda words: F.size(F.array_intersect(words, _strings(known))) >= min(need))
    hits = F.transform(blocks, lambda words: F.filter(
        F.transform(words, lambda word, at: F.struct(at.alias("at"), word.alias("word"))),
        lambda hit: hit.word.isin(known)))
    scanned = stored(split.select("_key", "_id", F.size("all").alias("n_words"),
                                  F.coalesce(places, none).alias("places"), hits.alias("blocks")),
                     "license-blocks")

    block = scanned.where("size(blocks) > 0").select("_key", F.explode("blocks").alias("hits")).select(
        "_key", "hits", F.array_distinct("hits.word").alias("block"))
    count = dict(block.select(F.explode("block").alias("word")).groupBy("word").count().collect())
    order = sorted(known, key=lambda word: (count.get(word, 0), word))
    place = {word: i for i, word in enumerate(order)}
    first = []
    for (label, words), least, run in zip(sets, need, longest):
        words = sorted(words, key=place.get)
        first += [(word, i, label, words, least, run) for i, word in
                  enumerate(words[:len(words) - least + 1])]
    lookup = docs.sparkSession.createDataFrame(
        first, "word string, nth int, label string, words array<string>, least int, run int")
    ordered = F.filter(_strings(order), lambda word: F.array_contains("block", word))
    rare = _strings(sorted({x[0] for x in first}))
    block = block.where(F.arrays_overlap("block", rare))
    found = once(block, own=ordered).select("_key", "hits", "own",
                                            F.posexplode("own").alias("pos", "word"))
    left = F.least("nth", "pos") + F.least(F.size("words") - F.col("nth"),
                                           F.size("own") - F.col("pos"))
    share = F.size(F.array_intersect("own", "words"))
    pairs = found.join(F.broadcast(lookup), "word").where(
        (F.size("own") >= F.col("least")) & (left >= F.col("least"))).where(share >= F.col("least"))

    def held(start: Column) -> Column:
        """How many different words of the template the run from a hit on has; 0 without its names."""
        stop = F.array_min(F.filter("stops", lambda at: at >= start.at))
        run = F.filter("hits", lambda hit: (hit.at >= start.at) & (hit.at < F.least(
            start.at + F.col("run"), stop)))
        own = F.array_intersect("words", F.transform(run, lambda hit: hit.word))
        named = F.size(F.array_intersect(own, _strings(names))) == F.size("names")
        return F.when(named, F.size(own)).otherwise(0)

    other = F.filter("hits", lambda hit: hit.word.isin(qualifiers)
                     & ~F.array_contains("words", hit.word))
    pairs = pairs.withColumn("names", F.array_intersect("words", _strings(names)))
    pairs = once(pairs, stops=F.transform(other, lambda hit: hit.at))
    pairs = once(pairs, held=F.array_max(F.transform("hits", held))).where("held >= least")
    notices = pairs.groupBy("_key").agg(F.array_sort(F.collect_set("label")).alias("notices"),
                                        F.max(F.col("held") / F.size("words")).alias("share"))
    return scanned.groupBy("_key", "_id", "n_words", "places").agg(F.count(F.lit(1)).alias("n")).join(
        notices, "_key", "left").select(
        "_id", "n", "n_words", "places",
        F.coalesce("notices", F.expr("cast(array() as array<string>)")).alias("notices"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
