"""Groups linked over chains, against the reference SQL and a known chain."""

from eventflow.operators.groups import linked_groups
from eventflow.plans import logins
from eventflow.testing import diff, duckdb_rows, spark_rows


def test_a_long_chain_is_one_group(spark):
    chain = [(f"u{k:03}", f"ip{k + step}") for k in range(120) for step in (0, 1)]
    odd = [("alone", "x"), ("alone", "x"), (None, "ip3"), ("none", None), ("p", "y"), ("q", "y"), ("q", "y")]
    got = linked_groups(spark.createDataFrame(chain + odd, "who string, ip string"), "who", "ip")
    assert {tuple(r) for r in got.collect()} == {(f"u{k:03}", "u000", 120) for k in range(120)} | {
        ("p", "p", 2), ("q", "p", 2)}
    assert linked_groups(spark.createDataFrame([], "who string, ip string"), "who", "ip").count() == 0


def test_linked_accounts_match_sql(spark, tiny, odd):
    for base in (tiny, odd):
        got, want = spark_rows(logins.linked_accounts(spark, base)), duckdb_rows(logins.LINKED_ACCOUNTS_SQL, base)
        assert got == want, diff(got, want)
