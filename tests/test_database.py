from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.sources.database import JdbcDatabase, range_predicates, sqlserver_url
from loadbay.spec import SqlServerSource


def _count_hits(preds, value):
    hits = 0
    for p in preds:
        env = {"k": value}
        expr = p.replace(" AND ", " and ").replace(" OR ", " or ").replace(" IS NULL", " is None")
        if expr == "1 = 1" or eval(expr, {}, env):
            hits += 1
    return hits


@settings(max_examples=200)
@given(st.integers(-1000, 1000), st.integers(0, 2000), st.integers(1, 12), st.integers(-1500, 3500))
def test_ranges_cover_every_key_once(lo, span, n, key):
    preds = range_predicates("k", lo, lo + span, n)
    assert _count_hits(preds, key) == 1


def test_ranges_count():
    assert len(range_predicates("reg_id", 1, 25000, 4)) == 4
    assert range_predicates("reg_id", 5, 5, 4) == ["1 = 1"]


def test_url_from_definition_keeps_certificate_checks():
    src = SqlServerSource("dbo.t", "db.example.test", "registry", 1433, 8, 1000)
    url = sqlserver_url(src)
    assert url.startswith("jdbc:sqlserver://db.example.test:1433;databaseName=registry;")
    assert "encrypt=true" in url and "trustServerCertificate=false" in url


def test_credentials_not_in_repr(spark):
    # Made-up credentials for the test.
    db = JdbcDatabase(spark, "jdbc:sqlserver://h:1;databaseName=d", "loader", "s3cret-made-up")
    assert "s3cret-made-up" not in repr(db)


def test_query_scan_filters_at_source(spark, small_zone):
    from loadbay.plans import database_reads

    df = database_reads.jdbc_query_scan(spark, small_zone)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,true)]" in plan
    changes = database_reads.registration_changes_since(spark, small_zone)
    assert "GreaterThanOrEqual(updated_at" in changes._jdf.queryExecution().executedPlan().toString()


def test_parallel_scan_equals_single_read(spark, small_zone):
    from loadbay.plans import database_reads
    from loadbay.plans.load import registrations_database
    from loadbay.sources.landing import LandingZone

    df = database_reads.jdbc_parallel_scan(spark, small_zone)
    zone = LandingZone(spark, small_zone)
    single = registrations_database(zone).read(zone.definition(17).source.table_or_query)
    assert sorted(df.collect()) == sorted(single.collect())
    assert df.count() == df.select("reg_id").distinct().count()
