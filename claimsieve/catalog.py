"""Registry of batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimsieve.plans import (
    billing,
    claims,
    drugs,
    duplicates,
    learning,
    messages,
    patients,
    stores,
)
from claimsieve.streaming import claims as claim_streams
from claimsieve.streaming import duplicates as duplicate_streams
from claimsieve.streaming import messages as message_streams
from claimsieve.streaming import orders as order_streams

_BATCH = (claims, stores, messages, drugs, duplicates, patients, billing, learning)
_STREAMING = (message_streams, duplicate_streams, claim_streams, order_streams)

# Every public function defined in one of these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (*_BATCH, *_STREAMING)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]
