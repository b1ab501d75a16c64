"""Text functions against plain-Python statements of the same rules, on generated strings."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tapline.functions import WHITESPACE, normalize_identifier, trim_key

ALPHABET = st.sampled_from(list("aBz09_- .KLG4590") + ["é", "٣", " ", "\t", "　", " "])
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=25)


def normalized_py(s):
    if s is None:
        return "-"
    letters = "".join(c for c in s if c.isascii() and c.isalpha())[:3].upper()
    digits = "".join(c for c in s if c.isascii() and c.isdigit())[:3]
    return letters + "-" + digits.rjust(3, "0")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_normalize_and_trim_match_their_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", normalize_identifier("s").alias("n"), trim_key("s").alias("t")).collect()
    for row in got:
        assert row["n"] == normalized_py(row["s"])
        assert row["t"] == (None if row["s"] is None else row["s"].strip(WHITESPACE))


NUMBERS = st.one_of(
    st.none(),
    st.from_regex(r"[ ]?[+-]?[0-9]{0,9}(\.[0-9]{0,4})?[ ]?", fullmatch=True),
    st.sampled_from(["", "x", "3500.0", " 3500", "3.5", "1e3", "2147483648", "t", "F", "TRUE", "0", "1"]),
)


def int_py(s):
    import re
    from decimal import Decimal
    if s is None:
        return None
    t = s.strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    d = Decimal(t)
    if d != d.to_integral_value():
        return None
    v = int(d)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def bool_py(s):
    if s is None:
        return None
    t = s.strip(WHITESPACE).lower()
    return {"true": True, "t": True, "1": True, "false": False, "f": False, "0": False, "": True}.get(t)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(NUMBERS, min_size=1, max_size=25))
def test_int_and_bool_parsers_match_their_rules(spark, texts):
    from tapline.functions import coerce_bool, coerce_int
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for row in df.select("s", coerce_int("s").alias("i"), coerce_bool("s").alias("b")).collect():
        assert row["i"] == int_py(row["s"]), row["s"]
        assert row["b"] == bool_py(row["s"]), row["s"]
