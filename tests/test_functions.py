import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from slotwise.functions import (
    layer_base_count,
    layer_base_sum,
    layer_max_cover,
    mean_base_height,
    parse_direction,
    parse_instant,
    parse_layers,
    quantize_speed,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_instants(spark):
    values = [
        "2024-03-30T20:40:00Z",
        "2024-03-30T22:40:00+02:00",
        "2024-03-30T15:40:00-05:00",
        "2024-03-30T20:40:00.000Z",
        "2024-03-30T20:40Z",
        "2024-03-30T22:40:00+0200",
        "2024-02-30T10:00:00Z",
        "N/A",
        "31/03/2024 20:40",
        "",
        None,
        "2024-03-30T20:40:00",
        "2024-03-30 20:40:00Z",
    ]
    want = dt.datetime(2024, 3, 30, 20, 40)
    got = one_column(spark, values, parse_instant)
    assert got[:6] == [want] * 6
    assert got[6:] == [None] * 7


def test_directions(spark):
    got = one_column(spark, ["090", "000", "360", " 270", "VRB", "12.7", "27O", "", None, "-10"], parse_direction)
    assert got == [90, 0, 360, 270, None, None, None, None, None, None]


def test_speed_rounds_on_single_precision(spark):
    values = ["7.25", "7.35", "7.75", "99.94", "99.96", "12", "120", "5KT", "n/a", "1O.5", "", None, " 4.1 ", "1e1"]
    got = one_column(spark, values, quantize_speed)
    expect = ["7.2", "7.3", "7.8", "99.9", None, "12.0", None, None, None, None, None, None, "4.1", None]
    assert got == [Decimal(v) if v else None for v in expect]


def test_layers_and_statistics(spark):
    values = [
        '[{"cover": 20, "baseHeight": 11, "type": "NC"}, {"cover":75,"baseHeight":12,"type":"NC"}]',
        "[]",
        None,
        "oops",
        "{}",
        "[{}]",
        '[{"cover":40,"baseHeight":100},{"cover":90}]',
        '[{"cover":1',
        "null",
        '[{"cover":50}] x',
        '[{"cover":50}],[{"cover":60}]',
        '[{"cover":50,"type":"a ] b"}] ',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    out = (
        df.select("i", parse_layers("s").alias("l"))
        .select(
            "i",
            F.size("l").alias("n"),
            layer_max_cover("l").alias("cover"),
            mean_base_height(layer_base_sum("l"), layer_base_count("l")).alias("base"),
        )
        .orderBy("i")
        .collect()
    )
    got = [(r.n, r.cover, r.base) for r in out]
    assert got[0] == (2, 75, 11)  # mean 11.5 is truncated
    assert got[1] == (0, None, None)
    assert [g[1:] for g in got[2:5]] == [(None, None)] * 3
    assert got[5] == (1, None, None)
    assert got[6] == (2, 90, 100)  # a layer without a base height counts for cover only
    assert [g[1:] for g in got[7:11]] == [(None, None)] * 4
    assert got[11] == (1, 50, None)


def exact_quantized(text):
    """Half-even rounding to one decimal on the exact value of the float32 nearest ``text``."""
    import decimal

    import numpy as np

    value = decimal.Decimal(float(np.float32(text)))
    rounded = value.quantize(decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_EVEN)
    return rounded if abs(rounded) < 100 else None


def test_speed_quantization_matches_exact_float32_rounding(spark):
    import random

    random.seed(5)
    texts = [f"{random.randint(0, 120)}.{random.randint(0, 999):0{random.choice([1, 2, 3])}d}" for _ in range(4000)]
    texts += [f"{i // 100}.{i % 100:02d}" for i in range(0, 10000, 5)]  # every .x5 case up to 100
    got = one_column(spark, texts, quantize_speed)
    assert got == [exact_quantized(t) for t in texts]


def python_instant(text):
    """Zoned ISO-8601 text as a naive UTC datetime, or None, by the same rules in Python."""
    import re

    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:?\d{2})", text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        value -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return value


def test_instant_parsing_matches_python(spark):
    import random

    random.seed(9)
    texts = []
    for _ in range(3000):
        date = f"2024-{random.randint(1, 13):02d}-{random.randint(1, 31):02d}"
        time = f"{random.randint(0, 24):02d}:{random.randint(0, 59):02d}"
        if random.random() < 0.8:
            time += f":{random.randint(0, 59):02d}"
            if random.random() < 0.3:
                time += "." + "".join(random.choice("0123456789") for _ in range(random.randint(1, 9)))
        zone = random.choice(["Z", "+02:00", "-05:00", "+0530", "", "+14:00"])
        texts.append(f"{date}T{time}{zone}")
    got = one_column(spark, texts, parse_instant)
    assert got == [python_instant(t) for t in texts]
