"""Streaming job that writes orders to the message topic and the claims store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from claimsieve.functions import hl7
from claimsieve.operators import intake
from claimsieve.session import materialize
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.streaming.runtime import StreamJob
from claimsieve.workspace import Workspace


def order_feed_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert orders into messages (`feed_mode` k), claims (d) or both (kd).

    Writes are idempotent: each sink skips orders it already has. Duplicates are stored once, and
    after a crash between the two writes, replaying the batch brings the second sink back in sync.
    Returns the contents of the enabled sinks, full outer joined on `order_id`.
    """
    workspace = Workspace(spark, data_dir, settings)
    orders = workspace.stream("rx_orders")
    outbox = workspace.outbox() if "k" in settings.feed_mode else None
    templates = workspace.table("message_templates") if outbox else None
    store = (
        workspace.claims_store(start_empty=True) if "d" in settings.feed_mode else None
    )

    def write_orders(batch_df: DataFrame, batch_id: int) -> None:
        distinct_orders = materialize(batch_df.distinct())
        if outbox:
            rendered = intake.render_messages(distinct_orders, templates)
            outbox.publish(intake.to_topic_records(rendered, settings.topic.name))
        if store:
            store.append(intake.orders_to_claims(distinct_orders))

    job = StreamJob(workspace, "order_feed")
    job.for_each_batch(orders, write_orders)
    job.run()

    outputs = []
    if outbox:
        outputs.append(
            outbox.read().select(
                "order_id", hl7.decode_payload("msg_value").alias("raw")
            )
        )
    if store:
        outputs.append(store.read().withColumnRenamed("id", "order_id"))
    return reduce(lambda left, right: left.join(right, "order_id", "full"), outputs)
