"""The composed job with service-backed and table-backed lookups."""

from collections import Counter

from streamenrich.operators.dimension import current_dimension
from streamenrich.plans import dimension_reports, enrichment
from streamenrich.sources.tables import read_table
from streamenrich.sources.topic import read_stored_topic
from tests.conftest import odd_tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_enrich_with_the_recorded_service(spark):
    tables = odd_tables()
    lookup = enrichment.service_lookup(enrichment.recorded_service(spark, tables))
    enriched, rejects, quarantined = enrichment.enrich(read_stored_topic(spark, tables, distinct=False), lookup)
    assert rows(enriched) == rows(enrichment.enrich_batch(spark, tables))
    assert rejects.count() == enrichment.rejected_lookups(spark, tables).count()
    assert rows(quarantined) == rows(enrichment.quarantine_messages(spark, tables))


def test_enrich_with_a_dimension_table(spark):
    tables = odd_tables()
    lookup = enrichment.table_lookup(current_dimension(read_table(spark, tables, "lookup_changes")))
    enriched, _, _ = enrichment.enrich(read_stored_topic(spark, tables, distinct=False), lookup)
    assert rows(enriched) == rows(dimension_reports.enrich_from_table(spark, tables))
