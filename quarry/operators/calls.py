"""Requests paired with the messages that answered them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from quarry.session import ship_package

#: Kinds of message in the order in which they count at one moment.
KINDS = ["Request", "Response", "Error"]
OUTCOMES = "service_name string, req_id string, requested_at timestamp, outcome string, answered_at timestamp"


class _Pairing:
    """Reads the messages of one service and request id in order of time; holds one open request."""

    def __init__(self):
        self.open = None

    def eval(self, message):
        if message["type"] == KINDS[0]:
            if self.open:
                yield *self.open, None, None
            self.open = message["service_name"], message["req_id"], message["moment"]
        elif self.open:
            yield *self.open, message["type"], message["moment"]
            self.open = None

    def terminate(self):
        if self.open:
            yield *self.open, None, None


def call_outcomes(messages: DataFrame) -> DataFrame:
    """Every request with its answer: the first one before the next request of the same id.

    ``messages`` has ``(type, service_name, req_id, moment)``; equal rows count
    once.  At one moment a request comes first, then a response, then an error.
    Returns ``(service_name, req_id, requested_at, outcome, answered_at,
    wait_ms)``, the last three null for a request without an answer.  Messages
    stream through the table function in order, so an id with very many of them
    needs no more memory than any other.
    """
    ship_package(messages.sparkSession)
    known = messages.where(F.col("type").isin(KINDS) & F.col("moment").isNotNull()).distinct()
    known = known.withColumn("kind", F.array_position(F.array(*map(F.lit, KINDS)), F.col("type")))
    pairing = udtf(_Pairing, returnType=OUTCOMES)
    found = pairing(known.asTable().partitionBy("service_name", "req_id").orderBy("moment", "kind"))
    return found.withColumn("wait_ms", F.unix_millis("answered_at") - F.unix_millis("requested_at"))
