"""Pack documents into training sequences using the minimum bin slack heuristic.

Documents are split into pieces only when necessary. Packing depends only on piece lengths, so the
plan is built from a length histogram, whose size is bounded by the capacity regardless of corpus
size. Spark then ranks the pieces of each length and joins them to the plan to get each piece's
sequence and offset.
"""

import logging
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.tasks import broadcast, map_texts
from claimsieve.llm.tokens import ID_BYTES, TextEncoder
from claimsieve.session import materialize, shuffle_partitions

log = logging.getLogger(__name__)

CAPACITY = 4096
MAX_PADDING = 0.02

_Pattern = tuple[Counter[int], int]
_CHUNK_BYTES = 5 << 20
_PLAN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "copies",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
    payload: Column | str = "ids",
) -> DataFrame:
    """Tokenize and pack documents, as in `tokenize_into_pieces` followed by `pack_pieces`.

    Each piece keeps a `payload`, which is either `ids` or a column derived from it.

    A document is split only if it is longer than a sequence, unless there are too few short pieces
    to fill the gaps left by long ones. If that would waste over `max_padding` of the sequences, the
    documents are read again and split at the largest divisor of `capacity` that avoids it.
    """

    def tokenize_and_hash(piece_tokens: int) -> tuple[DataFrame, dict[int, int]]:
        pieces = tokenize_into_pieces(docs, tokenizer_file, eos_id, piece_tokens)
        return _hash_pieces(
            pieces.select("doc_id", "start", "length", payload, "doc_tokens"), capacity
        )

    hashed_pieces, histogram = tokenize_and_hash(piece_tokens := capacity)
    patterns = list(minimum_slack_patterns(histogram, capacity))
    while piece_tokens > 1 and _excess_padding_ratio(patterns, capacity) > max_padding:
        piece_tokens = max(
            size for size in range(1, piece_tokens) if capacity % size == 0
        )
        patterns = list(
            minimum_slack_patterns(
                _split_histogram_lengths(histogram, piece_tokens), capacity
            )
        )
    if piece_tokens < capacity:
        log.info("Cutting documents every %d tokens, to save padding", piece_tokens)
        hashed_pieces, histogram = tokenize_and_hash(piece_tokens)
        patterns = list(minimum_slack_patterns(histogram, capacity))
    return _assign_to_sequences(hashed_pieces, patterns)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it every `capacity` tokens.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and
    `ids`, packed as little-endian uint32. A null or empty text produces only `eos_id`. Every row of
    `docs` is a separate document, regardless of its id. Only the driver needs `tokenizer_file`.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_bc = broadcast(docs.sparkSession, TextEncoder(tokenizer_json))
    text_ids = map_texts(
        lambda texts: encoder_bc.value.encode(texts), "text", "binary", _CHUNK_BYTES
    )
    ids = F.concat(text_ids, F.lit(eos_id.to_bytes(ID_BYTES, "little")))
    num_tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    pieces = F.transform(
        F.sequence(F.lit(0), num_tokens - 1, F.lit(capacity)),
        lambda start: F.struct(
            start.alias("start"),
            F.least(num_tokens - start, F.lit(capacity)).alias("length"),
            num_tokens.alias("doc_tokens"),
            F.substring("ids", ID_BYTES * start + 1, ID_BYTES * capacity).alias("ids"),
        ),
    )
    return docs.select("doc_id", ids.alias("ids")).select("doc_id", F.inline(pieces))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, replacing those columns if they exist.

    Pieces need a `length` from 1 to `capacity`; all other columns are passed through. Sequence ids
    start at 0 and offsets are contiguous. Duplicate pieces are each packed separately. The result
    does not depend on the input partitioning.
    """
    hashed_pieces, histogram = _hash_pieces(pieces, capacity)
    return _assign_to_sequences(
        hashed_pieces, minimum_slack_patterns(histogram, capacity)
    )


def build_sequences(
    packed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Build training rows with `sequence_id`, `tokens`, the piece `offsets` and the packed `ids`.

    Sequences are padded to `capacity` with `pad_id`, unless their length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = F.when(F.bit_count("tokens") == 1, 0).otherwise(
        capacity - F.col("tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length)
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "tokens", offsets, F.concat(ids, padding).alias("ids")
    )


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[_Pattern]:
    """Yield packing patterns (pieces per length) covering the histogram, with their repeat counts.

    Each sequence starts with the longest remaining piece, as it is the hardest to place later, and
    is filled as tightly as the remaining pieces allow. The pattern stays the best choice until one
    of its lengths has too few pieces left, so it is repeated until then. Each time that happens,
    the length's count is below `capacity` and at least halves, which bounds the number of patterns
    by a small multiple of `capacity`.
    """
    remaining = Counter(histogram)
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = Counter([longest]) + _find_closest_fill(
            lengths, remaining, capacity - longest
        )
        remaining[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= repeats * copies
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats


def _find_closest_fill(
    lengths: list[int], remaining: Counter[int], free_capacity: int
) -> Counter[int]:
    """Select the pieces that best fill `free_capacity`, solving subset sum with a bitset.

    Bit s of `sums` is set if some subset of the pieces adds up to s. Long pieces are tried first
    and the search stops at an exact fit, to save the short ones for later sequences.
    """
    sums = 1
    mask = (2 << free_capacity) - 1
    groups = []
    for length in reversed(lengths[: bisect_right(lengths, free_capacity)]):
        # Binary decomposition: groups of 1, 2, 4, ... pieces can add up to any count.
        available = min(remaining[length], free_capacity // length)
        copies = 1
        while available:
            copies = min(copies, available)
            groups.append((length, copies, sums))
            sums = (sums | sums << length * copies) & mask
            available, copies = available - copies, 2 * copies
        if sums >> free_capacity:
            break
    target_sum = sums.bit_length() - 1
    selected = Counter()
    for length, copies, prev_sums in reversed(groups):
        if not prev_sums >> target_sum & 1:
            selected[length] += copies
            target_sum -= length * copies
    return selected


def _excess_padding_ratio(patterns: list[_Pattern], capacity: int) -> float:
    """Return the fraction of sequences that a perfect packing would not need."""
    num_sequences = sum(repeats for _, repeats in patterns)
    num_tokens = sum(repeats * sum(pattern.elements()) for pattern, repeats in patterns)
    min_sequences = -(-num_tokens // capacity)
    return (num_sequences - min_sequences) / max(num_sequences, 1)


def _split_histogram_lengths(
    histogram: Mapping[int, int], piece_tokens: int
) -> Counter[int]:
    """Return the length histogram after splitting all pieces every `piece_tokens` tokens."""
    split_histogram: Counter[int] = Counter()
    for length, count in histogram.items():
        split_histogram[piece_tokens] += length // piece_tokens * count
        split_histogram[length % piece_tokens] += count
    del split_histogram[0]
    return split_histogram


def _hash_pieces(pieces: DataFrame, capacity: int) -> tuple[DataFrame, dict[int, int]]:
    """Return a materialized table of each `piece` and its hash (`ticket`), and a length histogram."""
    # Most pieces may have the same length, so rank them in hash buckets (`lane`) to avoid skew.
    num_buckets = shuffle_partitions(pieces.sparkSession)
    hashed_pieces = materialize(
        pieces.drop("sequence_id", "offset")
        .select(F.struct("*").alias("piece"), F.col("length").cast("long"))
        .withColumn("ticket", F.shiftrightunsigned(F.xxhash64("piece"), 1))
        .withColumn("lane", F.expr(f"ticket div {((1 << 63) - 1) // num_buckets}"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(hashed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    return hashed_pieces, histogram


def _assign_to_sequences(
    hashed_pieces: DataFrame, patterns: Iterable[_Pattern]
) -> DataFrame:
    """Rank the pieces of each length by hash, then look up their sequence and offset in the plan."""
    plan = hashed_pieces.sparkSession.createDataFrame(_build_plan_table(patterns))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_sizes = hashed_pieces.groupBy("length", "lane").count()
    bucket_offsets = bucket_sizes.select(
        "length", "lane", (running_count - F.col("count")).alias("before")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("ticket")
    )
    return (
        hashed_pieces.join(bucket_offsets, ["length", "lane"])
        .withColumn("rank", F.col("before") + rank_in_bucket - 1)
        .join(F.broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def _build_plan_table(patterns: Iterable[_Pattern]) -> pa.Table:
    """Build one row per pattern and length, mapping a range of ranks to sequences and offsets."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in patterns:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += repeats * copies
            rows.append(
                (length, first_rank, next_rank[length], sequence_id, copies, offset)
            )
            offset += length * copies
        sequence_id += repeats
    schema = pa.schema([(name, pa.int64()) for name in _PLAN_COLUMNS])
    return pa.Table.from_pylist([dict(zip(_PLAN_COLUMNS, row)) for row in rows], schema)
