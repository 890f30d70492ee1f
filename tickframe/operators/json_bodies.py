"""Parse JSON bodies that may be malformed."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from tickframe.functions.evaluation import evaluate_once

# The parser's nesting limit is 1,000 levels. All extracted fields are far shallower than this cutoff.
_MAX_DEPTH = 100
# Matches a bracket, or all text up to the next bracket outside a string literal.
_TOKEN_PATTERN = r'(?s)[\[\]{}]|(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+"?)++'
_END_SENTINEL = uuid.uuid4().hex


def with_json(df: DataFrame, name: str, path: str, data_type: str) -> DataFrame:
    """Parse ``body`` and add the value at ``path`` (e.g. ``.data.children``, or empty for the root) as column ``name``.

    The result is null unless ``body`` is exactly one complete JSON document, and any part that does not match
    ``data_type`` is null. Duplicate keys resolve to the last value. Spark only supports that as a session setting,
    so this function enables ``spark.sql.variant.allowDuplicateKeys``.

    The parser stops after the first value and ignores trailing text. To detect that, the body is parsed as the first
    element of an array and is considered complete only if the second element is a randomly generated sentinel.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def try_parse(text: Column) -> Column:
        return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))

    body, envelope = col("body"), col(name)
    is_complete = try_variant_get(envelope, "$[1]", "string") == _END_SENTINEL
    parsed = df.withColumn(
        name,
        evaluate_once(coalesce(try_parse(body), try_parse(_truncate_nesting(body)))),
    )
    return parsed.withColumn(
        name, when(is_complete, try_variant_get(envelope, f"$[0]{path}", data_type))
    )


def _truncate_nesting(body: Column) -> Column:
    """Replace values nested deeper than ``_MAX_DEPTH`` with JSON ``null``. Return null if there are none."""
    tokens = regexp_extract_all(body, lit(_TOKEN_PATTERN), 0)

    def update_state(state: Column, token: Column, result: Column) -> Column:
        depth_delta = token.isin("[", "{").cast("int") - token.isin("]", "}").cast(
            "int"
        )
        return struct(
            (state.depth + depth_delta).alias("depth"), result.alias("result")
        )

    def check_depth(state: Column, token: Column) -> Column:
        return update_state(state, token, state.result | (state.depth > _MAX_DEPTH))

    def append_token(state: Column, token: Column) -> Column:
        output_token = when(
            (state.depth == _MAX_DEPTH) & token.isin("[", "{"), "null"
        ).otherwise(token)
        text = when(state.depth > _MAX_DEPTH, state.result).otherwise(
            concat(state.result, output_token)
        )
        return update_state(state, token, text)

    def reduce_tokens(initial: bool | str, reducer) -> Column:
        return aggregate(
            tokens, struct(lit(0).alias("depth"), lit(initial).alias("result")), reducer
        ).result

    return when(reduce_tokens(False, check_depth), reduce_tokens("", append_token))
