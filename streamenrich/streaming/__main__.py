"""Command line of the deployed job: ``python -m streamenrich.streaming --brokers ... ``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from streamenrich.session import checkpoint_root
from streamenrich.streaming.jobs import deploy_enrichment


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Enrich a Kafka topic through an HTTP lookup service.")
    p.add_argument("--brokers", required=True, help="Kafka bootstrap servers")
    p.add_argument("--group-id", required=True, help="consumer group id prefix")
    p.add_argument("--input-topic", required=True)
    p.add_argument("--output-topic", required=True)
    p.add_argument("--base-url", required=True, help="lookup service base URL")
    p.add_argument("--output-root", help="folder for quarantine, rejects and latest state")
    p.add_argument("--checkpoint", help="checkpoint folder of the query")
    p.add_argument("--max-offsets-per-trigger", type=int, default=100_000)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("streamenrich").getOrCreate()
    root = checkpoint_root(spark)
    q = deploy_enrichment(spark, a.brokers, a.group_id, a.input_topic, a.output_topic, a.base_url,
                          a.output_root or f"{root}/enrich-output",
                          a.checkpoint or f"{root}/enrich-checkpoint",
                          a.max_offsets_per_trigger)
    q.awaitTermination()


if __name__ == "__main__":
    main()
