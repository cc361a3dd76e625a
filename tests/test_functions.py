from decimal import Decimal

import hashlib


from martforge.functions import (
    SURROGATE_KEY_NULL_MARKER,
    cents_to_dollars,
    discount_rate,
    format_dollars,
    money_text,
    standardize_address,
    surrogate_key,
)


def md5(s):
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def test_surrogate_key_replaces_nulls_and_collides_by_design(spark):
    df = spark.createDataFrame(
        [("Ada", "L."), (None, "Q."), ("a-b", "c"), ("a", "b-c"), (" Ada", "L.")], "f string, l string"
    )
    keys = [r[0] for r in df.select(surrogate_key("f", "l")).collect()]
    assert keys[0] == md5("Ada-L.")
    assert keys[1] == md5(f"{SURROGATE_KEY_NULL_MARKER}-Q.")
    assert keys[2] == keys[3]
    assert keys[4] != keys[0]


def test_money_is_exact(spark):
    df = spark.createDataFrame([(1000,), (-199,), (None,), (1,)], "c bigint")
    out = df.select(cents_to_dollars("c").alias("d"))
    assert out.schema[0].dataType.simpleString() == "decimal(38,6)"
    assert [r.d for r in out.collect()] == [Decimal("10"), Decimal("-1.99"), None, Decimal("0.01")]
    tripled = out.select(format_dollars("d").alias("t"))
    assert tripled.schema[0].dataType.simpleString() == "decimal(16,2)"
    assert [r.t for r in tripled.collect()] == [Decimal("30.00"), Decimal("-5.97"), None, Decimal("0.03")]


def test_format_dollars_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.001666"),), (Decimal("-0.001667"),)], "d decimal(38,6)")
    assert [r[0] for r in df.select(format_dollars("d")).collect()] == [Decimal("0.00"), Decimal("-0.01")]
    assert [r[0] for r in df.select(format_dollars("d", multiplier=1, scale=3)).collect()] == [
        Decimal("0.002"),
        Decimal("-0.002"),
    ]


def test_discount_rate_is_exact_match(spark):
    df = spark.createDataFrame([("coupon",), ("COUPON",), (" coupon",), (None,), ("gift_card",)], "m string")
    rates = [r[0] for r in df.select(discount_rate("m")).collect()]
    assert rates == [Decimal("0.05"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00")]


def test_money_text(spark):
    df = spark.createDataFrame([(Decimal("-12.5"),), (Decimal("0"),), (None,)], "a decimal(10,2)")
    assert [r[0] for r in df.select(money_text("a")).collect()] == ["-12.50", "0.00", None]


ADDRESS_CASES = [
    ("12 Main St.", "12 main street", "12 main street"),
    ("5 Park AVE", "5 park avenue", "5 park avenue"),
    ("7 Oak Dr., Elm Ln.", "7 oak drive, elm lane", "7 oak drive, elm lane"),
    ("21st St", "21st street", "21st street"),
    ("9 High Street.", "9 high street", "9 high street"),
    ("St. Louis Ave.", "street louis avenue", "street louis avenue"),
    ("3 West. Rd", "3 westreet rd", "3 west. rd"),
    ("Lincoln. Blvd", "lincolane blvd", "lincoln. blvd"),
    ("8 Stone Avery", "8 stone avery", "8 stone avery"),
    ("  Rue  Élysée st  ", "  rue  élysée street  ", "  rue  élysée street  "),
    ("éSt dr", "éstreet drive", "éstreet drive"),
    (None, None, None),
]


def test_standardize_address_cases(spark):
    df = spark.createDataFrame([(i, a) for i, (a, _, _) in enumerate(ADDRESS_CASES)], "address_id bigint, address string")
    full = standardize_address(df, "address").orderBy("address_id")
    assert len(full.columns) == 2 + 13
    assert [r.standardized_address_final for r in full.collect()] == [c[1] for c in ADDRESS_CASES]
    strict = standardize_address(df, "address", keep_steps=False, strict=True).orderBy("address_id")
    assert [r.standardized_address_final for r in strict.collect()] == [c[2] for c in ADDRESS_CASES]


def test_standardize_address_steps_chain(spark):
    df = spark.createDataFrame([(1, "West. St.")], "address_id bigint, address string")
    r = standardize_address(df, "address").first()
    assert r.standardized_address == "west. st."
    assert r.standardized_address_st == "west. street."
    assert r.standardized_address_st_dot == "westreet street."
    assert r.standardized_address_st_dot_no_period == "westreet street"
