import math
import re

from sluice.llm import licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def shares(text):
    """Largest share of each template in a run of words that has its names, with its label."""
    words = re.findall(WORD, (text or "").lower())
    for label, template in licenses.TEMPLATES:
        own, run = set(template.split()), licenses.ROOM * len(template.split())
        others = set(licenses.QUALIFIERS) - own
        ends = [next((i for i in range(k, len(words)) if words[i] in others), k + run)
                for k in range(len(words) + 1)]
        held = [own & set(words[k:min(k + run, end)]) for k, end in enumerate(ends)]
        names = own & set(licenses.NAMES)
        yield max(len(x) if names <= x else 0 for x in held) / len(own), label


def test_labels_equal_brute_force(spark):
    texts = [None, "", "Released under the MIT License.", "mit\nLICENSE and the mit-license",
             "An apache  license", "Licensed under CC BY-NC 4.0.", "General public License",
             "license mit", "licensed under by\nnc 4 0 cc", "the of and in to a",
             "This work is licensed under the GNU General Public License, version 3.",
             "Redistribution and use in source and binary forms, without modification, are permitted "
             "provided that the conditions are met", "under cc by nc 4", "mit license " * 3]
    texts += [" ".join(words.split()[k:]) for _, words in licenses.TEMPLATES for k in range(5)]
    # Made-up texts: notices at many places of long lines, whole or with words between.
    longest = licenses.ROOM * max(len(words.split()) for _, words in licenses.TEMPLATES)
    texts += [" ".join(["x"] * k + words.split() + ["y"] * 150) for _, words in licenses.TEMPLATES
              for k in (40, longest - 1, longest, 2 * longest - 1, 2 * longest, 170)]
    texts += [("z " * k).join(f"{word} " for word in words.split())
              for _, words in licenses.TEMPLATES for k in (1, 2, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r._id: r for r in licenses.scan_licenses(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(WORD, (text or "").lower())
        places = sorted((k, label) for phrase, label in licenses.PHRASES.items()
                        for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split())
        near = [(s, label) for s, label in shares(text) if s >= 0.8 - 1e-9]
        assert found[i].n_words == len(words)
        assert sorted(map(tuple, found[i].places)) == places
        assert found[i].notices == sorted({label for _, label in near})
        assert math.isclose(found[i].score, 1.0 if places else max(near, default=(0,))[0])


def test_wrapped_notices_and_words_scattered_over_a_long_line(spark):
    # Made-up files: notices wrapped as in source code, and template words far apart.
    texts = ["# Redistribution and use in source and binary forms, with or without\n"
             "# modification, are permitted provided that the following conditions are met:",
             " * Permission is hereby granted, free of charge, to any person obtaining\n"
             " * a copy of this software and associated documentation files",
             "This Source Code Form is subject to the terms\nof the Mozilla Public\nLicense, v. 2.0.",
             " ".join(word + " filler" * 40 for _, words in licenses.TEMPLATES
                      for word in words.split())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r._id: r.notices for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: ["bsd"], 1: ["mit"], 2: ["mpl"], 3: []}


def test_notices_of_other_licenses_get_no_label(spark):
    texts = ["Released under the BSD License.",
             "Licensed under the GNU General Public License, version 2.0", "Licensed under CC BY 4.0",
             "Permission is hereby granted, free of charge, to any person or organization obtaining "
             "a copy of the software and accompanying documentation covered by this license",
             "Released under the MIT/X11 License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r._id: r.notices for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: [], 1: ["gpl"], 2: ["cc-by"], 3: [], 4: ["mit"]}


def test_one_word_makes_another_license(spark):
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    gnu = ("you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
           "as published by the Free Software Foundation")
    expected = {
        cc.format(""): ["cc-by"], cc.format("-NonCommercial"): ["cc-by-nc"],
        cc.format("-NoDerivatives"): ["cc-by-nd"], cc.format("-ShareAlike"): ["cc-by-sa"],
        cc.format("-NonCommercial-NoDerivatives"): ["cc-by-nc-nd"],
        cc.format("-NonCommercial-ShareAlike"): ["cc-by-nc-sa"], cc.format("-NonCommercial-NoDerivs"): [],
        # Order does not count, so a qualifier close behind a notice gives both labels.
        cc.format("") + " NonCommercial use is free of charge.": ["cc-by", "cc-by-nc"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"], "Licensed under CC BY-ND 4.0": ["cc-by-nd"],
        "This program is free software: " + gnu.format(""): ["gpl"],
        "This program is free software: " + gnu.format("Affero "): ["agpl"],
        "This library is free software; " + gnu.format("Lesser "): ["lgpl"],
        "Permission to use, copy, modify, distribute, and sell this software and its documentation for any "
        "purpose is hereby granted without fee, provided that the above copyright notice appear in all "
        "copies": []}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r._id: r.notices for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_empty_table(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
