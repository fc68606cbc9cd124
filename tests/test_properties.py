"""Property checks over generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardwatch.operators import serving
from wardwatch.operators.requests import parse_bound

DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=4)
BOUND_LIKE = st.one_of(
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", DIGITS, DIGITS, DIGITS),
    st.builds(
        lambda y, m, d, sep, h, mi, s, frac, z: f"{y}-{m}-{d}{sep}{h}:{mi}:{s}{frac}{z}",
        DIGITS, DIGITS, DIGITS, st.sampled_from([" ", "T", "t"]), DIGITS, DIGITS, DIGITS,
        st.sampled_from(["", ".5", ".12", ".123", ".1234"]), st.sampled_from(["", "Z", "z", "+07:00"]),
    ),
    st.text(max_size=25),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(BOUND_LIKE, min_size=1, max_size=40))
def test_bound_parsers_agree(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "v string").select("v", parse_bound(F.col("v")).alias("b")).collect()
    for row in got:
        assert row.b == serving.try_parse_bound(row.v), row.v


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 9)), max_size=6, unique_by=lambda r: r[0]),
    updates=st.lists(st.tuples(st.sampled_from(["b", "c", "d", None]), st.integers(10, 19)), max_size=6, unique_by=lambda r: r[0]),
)
def test_upsert_is_a_keyed_replace(spark, target, updates):
    from wardwatch.operators.merge import upsert

    schema = "k string, v int"
    merged = upsert(spark.createDataFrame(target, schema), spark.createDataFrame(updates, schema), ["k"])
    expected = dict(target)
    expected.update(dict(updates))
    got = [tuple(r) for r in merged.collect()]
    assert len(got) == len(expected)
    assert dict(got) == expected
