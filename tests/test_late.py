
import pytest

from late_model import late_and_closed, to_dt, valid_in_order
from sluice.plans import logs as log_plans


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_rows_match_brute_force(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    late, _ = late_and_closed(valid_in_order(sf_dir, "web01-access"))
    expected = sorted((k[0], k[1], k[2], to_dt(ts), to_dt(start), to_dt(top))
                      for k, ts, start, top in late)
    got = sorted(tuple(r) for r in log_plans.log_late_drop(spark, sf_dir).collect())
    assert got == expected
    assert len(expected) > 0


@pytest.mark.parametrize("scale,batch", [("sf0.01", 100), ("sf0.01", 7), ("odd", 1000)])
def test_rows_a_batch_watermark_still_counts(spark, data_root, scale, batch):
    sf_dir, topic = f"{data_root}/{scale}", "web01-access"
    valid = {key: ts for key, ts, _ in valid_in_order(sf_dir, topic)}
    known = spark.read.parquet(f"{sf_dir}/log_lines.parquet").where(f"topic = '{topic}'")
    keys = ["topic", "channel_partition", "msg_offset"]
    order = spark.read.parquet(f"{sf_dir}/log_deliveries.parquet").join(known.select(*keys).distinct(), keys).orderBy(
        "delivery_seq", "channel_partition", "msg_offset").select(*keys)
    top, tops, expected = 0, [0, 0], {}
    for i, key in enumerate(map(tuple, order.collect())):
        if i % batch == 0:
            tops.append(top)
        if key not in valid:
            continue
        start = valid[key] // 30_000_000 * 30_000_000
        if start + 35_000_000 <= top:
            dropped, counted = expected.get(to_dt(start), (0, 0))
            # The watermark of a batch comes from the batches up to the last but one.
            expected[to_dt(start)] = dropped + 1, counted + (start + 35_000_000 > tops[-2])
        top = max(top, valid[key])
    got = log_plans.watermark_divergence(spark, sf_dir, batch_rows=batch).collect()
    assert expected and {r[0]: tuple(r[1:]) for r in got} == expected and len(got) == len(expected)
