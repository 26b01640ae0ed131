"""Default entry point: enrich orders with the goods name valid when each was placed.

    python -m tidecast TABLE_FOLDER OUTPUT_FOLDER            # batch over the stored logs
    python -m tidecast TABLE_FOLDER OUTPUT_FOLDER --stream   # streams, until stopped

The batch run writes one Parquet table; the streaming run appends each
micro-batch's orders under OUTPUT_FOLDER/orders and keeps its checkpoint below
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from tidecast.plans.orders import order_goods_name_enrich
from tidecast.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidecast", description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder holding order_events and goods_changes")
    parser.add_argument("out", help="output folder")
    parser.add_argument("--stream", action="store_true", help="run as a streaming job")
    args = parser.parse_args(argv)
    spark = build_session("tidecast-order-goods")
    if args.stream:
        from tidecast.streaming.keyed_jobs import enrich_orders_stream
        enrich_orders_stream(spark, args.tables, args.out).awaitTermination()
    else:
        order_goods_name_enrich(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
