"""Command line: run a job over a folder of source tables.

    python -m pricelake.cli <job> <folder> [--lake PATH] [--out PATH] [--show N] [--run-id ID]
    python -m pricelake.cli follow_drop_folder <folder> --lake PATH [--interval "30 seconds"] [--max-bytes N]

Jobs that need a lake location use ``--lake``, ``pricelake.lake.root`` or the
shared ``spark.checkpoint.dir`` of the session.  A following job runs until it
is stopped, and a later one goes on in the same lake.  Any failure exits
non-zero.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import comments, landing, layers, reports, requests, streams, training
from .session import LAKE_ROOT_KEY, build_session
from .sources.folders import MAX_BYTES

#: Jobs over a folder of Parquet source tables, by name.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "build_silver": layers.build_silver,
    "build_gold": layers.build_gold,
    "join_items": layers.join_items,
    "join_products": layers.join_products,
    "join_reviews": layers.join_reviews,
    "require_amounts": layers.require_amounts,
    "item_cost_estimate": layers.item_cost_estimate,
    "drop_incomplete": training.drop_incomplete,
    "trim_price_outliers": training.trim_price_outliers,
    "positive_cost": training.positive_cost,
    "nonnegative_freight": training.nonnegative_freight,
    "plausible_delivery": training.plausible_delivery,
    "training_set": training.training_set,
    "stage_counts": training.stage_counts,
    "price_quantile": training.price_quantile,
    "price_quantile_approx": training.price_quantile_approx,
    "category_price_quantiles": training.category_price_quantiles,
    "category_price_quantiles_approx": training.category_price_quantiles_approx,
    "delivery_tier_mix_by_category": training.delivery_tier_mix_by_category,
    "review_tier_mix_by_category": training.review_tier_mix_by_category,
    "mean_price_baseline_errors": training.mean_price_baseline_errors,
    "select_features": training.select_features,
    "split_train_test": training.split_train_test,
    "split_by_order": training.split_by_order,
    "input_example": training.input_example,
    "train_price_model": training.train_price_model,
    "price_model_without_cost": training.price_model_without_cost,
    "fit_price_model": training.fit_price_model,
    "predict_prices": training.predict_prices,
    "save_run": training.save_run,
    "load_run": training.load_run,
    "choose_price_model": training.choose_price_model,
    "comment_sentiment": comments.comment_sentiment,
    "order_delivery_days": reports.order_delivery_days,
    "late_delivery_report": reports.late_delivery_report,
    "orphan_line_report": reports.orphan_line_report,
    "unknown_product_report": reports.unknown_product_report,
    "duplicate_line_report": reports.duplicate_line_report,
    "reviews_per_item_fanout": reports.reviews_per_item_fanout,
    "product_line_summary": reports.product_line_summary,
    "distinct_products_approx": reports.distinct_products_approx,
    "review_score_numbers": reports.review_score_numbers,
    "category_names_coverage": reports.category_names_coverage,
    "seller_scorecard": reports.seller_scorecard,
    "forecast_seller_sales": reports.forecast_seller_sales,
    "validate_requests": requests.validate_requests,
    "conform_requests": requests.conform_requests,
    "delivery_tiers": requests.delivery_tiers,
    "review_tiers": requests.review_tiers,
    "feature_profile": requests.feature_profile,
    "seller_figures_at_asking_price": requests.seller_figures_at_asking_price,
    "format_figures": requests.format_figures,
    "loss_making_requests": requests.loss_making_requests,
    "price_request_lateness": requests.price_request_lateness,
    "score_price_requests": requests.score_price_requests,
    "seller_report": requests.seller_report,
    "asking_price_gap": requests.asking_price_gap,
    "validate_request_stream": streams.validate_request_stream,
    "score_request_stream": streams.score_request_stream,
    "seller_report_stream": streams.seller_report_stream,
    "object_keys": landing.object_keys,
    "supported_files": landing.supported_files,
    "scan_drop_folder": landing.scan_drop_folder,
    "current_landed_objects": landing.current_landed_objects,
    "audit_landing_area": landing.audit_landing_area,
    "image_catalog": landing.image_catalog,
    "image_captions": landing.image_captions,
    "fetch_objects": landing.fetch_objects,
    "sample_images": landing.sample_images,
    "land_drop_folder": landing.land_drop_folder,
    "failed_landings": landing.failed_landings,
}

#: Jobs over a real folder of files.
FOLDER_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "landed_drop_folder": landing.landed_drop_folder,
}
FOLLOW = "follow_drop_folder"

#: Jobs over raw CSV exports (``<raw_dir>/<table>.csv``).
RAW_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "refresh_layers": layers.refresh_layers,
    "refresh_bronze": layers.refresh_bronze,
    "scan_csv_sources": layers.scan_csv_sources,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="pricelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, *RAW_JOBS, *FOLDER_JOBS, FOLLOW]))
    parser.add_argument("folder", help="source tables, raw exports or the drop folder")
    parser.add_argument("--lake", help="where layers, models and landed files are kept")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--run-id", help="score with this saved model instead of the newest")
    parser.add_argument("--interval", default="30 seconds", help="how often to look at a followed folder")
    parser.add_argument("--max-bytes", type=int, default=MAX_BYTES, help="the longest file that a followed folder lands")
    args = parser.parse_args(argv)
    spark = build_session(conf={LAKE_ROOT_KEY: args.lake} if args.lake else None)
    if args.job == FOLLOW:
        if not spark.conf.get(LAKE_ROOT_KEY, None):
            parser.error(f"{FOLLOW} needs --lake, so that a later run can go on")
        landing.follow_drop_folder(spark, args.folder, interval=args.interval, max_bytes=args.max_bytes).awaitTermination()
        return 0
    job = (JOBS | RAW_JOBS | FOLDER_JOBS)[args.job]
    chosen = {} if args.run_id is None else {"run_id": args.run_id}
    if chosen and "run_id" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} uses no saved model")
    result = job(spark, args.folder, **chosen)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
