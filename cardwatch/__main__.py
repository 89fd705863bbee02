"""Run one job from the command line, e.g. with spark-submit.

    python -m cardwatch JOB DATA_DIR [--out PATH]

JOB is one of the names listed by ``python -m cardwatch --list``; DATA_DIR is
the folder holding the tables.  The result is written as Parquet to PATH, or
counted when no PATH is given.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cardwatch.plans import features, ingest, messages, models, streams, workflows

JOBS = {
    "ingest_history_files": ingest.ingest_history_files,
    "ingest_new_files": ingest.ingest_new_files,
    "ingest_upload_objects": ingest.ingest_upload_objects,
    "build_feature_table": features.build_feature_table,
    "build_new_feature_table": features.build_new_feature_table,
    "features_with_history_lookback": features.features_with_history_lookback,
    "extract_features": features.extract_features,
    "publish_new_transactions": messages.publish_new_transactions,
    "route_transactions": messages.route_transactions,
    "route_counts": messages.route_counts,
    "train_fraud_model": models.train_fraud_model,
    "deploy_model_version": models.deploy_model_version,
    "batch_score_and_route": models.batch_score_and_route,
    "evaluate_model_holdout": models.evaluate_model_holdout,
    "train_boosted_forest": models.train_boosted_forest,
    "stream_fraud_inference": streams.stream_fraud_inference,
    "stream_model_inference": streams.stream_model_inference,
    "stream_features_and_score": streams.stream_features_and_score,
    "model_building_workflow": workflows.model_building_workflow,
    "new_transactions_feed": workflows.new_transactions_feed,
    "inference_workflow": workflows.inference_workflow,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cardwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(f"{name}: {(JOBS[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    spark = SparkSession.builder.appName(f"cardwatch-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
