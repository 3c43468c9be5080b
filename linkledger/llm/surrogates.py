"""Pseudonymize personal data (PII) with realistic surrogates derived from a secret key.

A surrogate preserves its entity's type, gender, script and format: a female name in Cyrillic maps to another one,
and a card number keeps its spacing and passes the Luhn check if the original did. Across the whole corpus,

* all mentions of an entity map to the same surrogate (coreference),
* no two entities share a surrogate (distinctness), and
* no surrogate equals a real value, except for listed given names and days of the year, which are permuted.

Only documents that contain PII are materialized and shuffled. The others are scanned a second time instead.
The scratch tables hold the real values, so the shared directory needs the same protection as the input.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from linkledger.functions.naming import unique_column_name
from linkledger.llm.columns import make_struct, text_or_empty, with_struct_fields
from linkledger.llm.personal_data import BIRTH_DATE, mentions
from linkledger.llm.personal_names import GENDER_BY_NAME
from linkledger.llm.surrogate_values import generate_surrogate, format_surrogate
from linkledger.operators.joins import salted_join
from linkledger.operators.ranking import keep_first
from linkledger.operators.scratch import materialize

_ENTITY_KEY = ["kind", "value"]
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_REWRITTEN_TYPE = pa.struct([("text", pa.string()), ("surrogates", _SPANS_TYPE)])


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``surrogates``: the ``kind``, ``start`` and ``end`` of each replacement.

    Offsets refer to the rewritten text. Texts without PII, including null and empty ones, are unchanged and get an
    empty array. No id column is required, and duplicate rows are rewritten identically.
    """
    mentions_col, row_id_col, edits_col = (
        unique_column_name(base_name, docs)
        for base_name in ("mentions", "row", "edits")
    )
    annotated = with_struct_fields(
        docs, make_struct(**{mentions_col: mentions(text_or_empty())})
    )
    pii_docs = materialize(
        annotated.where(F.size(mentions_col) > 0).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    mention_spans = pii_docs.select(row_id_col, F.inline(mentions_col))
    doc_edits = (
        salted_join(mention_spans, assign_surrogates(mention_spans, key), _ENTITY_KEY)
        .groupBy(row_id_col)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "end", "kind", "surrogate"))
            ).alias(edits_col)
        )
    )
    rewrite_udf = F.arrow_udf(_apply_edits, from_arrow_type(_REWRITTEN_TYPE))
    rewritten = with_struct_fields(
        pii_docs.join(doc_edits, row_id_col), rewrite_udf(text_or_empty(), edits_col)
    ).drop(mentions_col, row_id_col, edits_col)
    unchanged = annotated.where(F.size(mentions_col) == 0).drop(mentions_col)
    return rewritten.union(
        unchanged.withColumn("surrogates", F.array().cast(from_arrow_type(_SPANS_TYPE)))
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value``.

    Each attempt generates a candidate for every unassigned entity. A candidate is rejected if it is a real value or
    is already assigned. If several entities get the same candidate, the one that sorts first keeps it. An entity
    that never collides has the same surrogate in any corpus under the same key.
    """
    if not key:
        raise ValueError("the key must not be empty")
    pending = materialize(entities.select(*_ENTITY_KEY).distinct())
    is_permutable = F.col("value").isin(*GENDER_BY_NAME) | (F.col("kind") == BIRTH_DATE)
    reserved = pending.where(~is_permutable).select(F.col("value").alias("surrogate"))
    assigned = []
    for attempt in count():
        candidates = pending.withColumn(
            "surrogate", _candidate_surrogate(key, attempt)
        ).join(reserved, "surrogate", "left_anti")
        assigned.append(
            materialize(
                keep_first(candidates, ["surrogate"], _ENTITY_KEY).select(
                    *_ENTITY_KEY, "surrogate"
                )
            )
        )
        pending = materialize(pending.join(assigned[-1], _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            break
        reserved = reserved.union(assigned[-1].select("surrogate"))
    return reduce(DataFrame.union, assigned)


def _candidate_surrogate(key: bytes, attempt: int) -> Column:
    def generate_candidates(kinds: pa.Array, values: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist())
        return pa.array(
            [generate_surrogate(key, kind, value, attempt) for kind, value in entities],
            pa.string(),
        )

    return F.arrow_udf(generate_candidates, "string")(*_ENTITY_KEY)


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def replace_spans(
        text: str, doc_edits: list[dict]
    ) -> tuple[bytes, list[tuple[str, int, int]]]:
        parts = []
        spans = []
        read_offset = 0
        write_offset = 0
        for edit in doc_edits:
            replacement = format_surrogate(
                edit["kind"], text[edit["start"] : edit["end"]], edit["surrogate"]
            )
            start = write_offset + edit["start"] - read_offset
            parts += [text[read_offset : edit["start"]], replacement]
            read_offset = edit["end"]
            write_offset = start + len(replacement)
            spans.append((edit["kind"], start, write_offset))
        return "".join([*parts, text[read_offset:]]).encode(), spans

    return pa.array(
        [
            replace_spans(text.as_py(), doc_edits.as_py())
            for text, doc_edits in zip(texts, edits)
        ],
        _REWRITTEN_TYPE,
    )
