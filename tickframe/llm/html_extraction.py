"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

1. A token's occurrence vector holds its count on each page of its host. Tokens with equal vectors form an
   equivalence class, because the same part of the template generates them.
2. A frequent class is valid if its tokens are consistently ordered and its occurrences nest with those of the other
   classes. The valid classes make up the template.
3. The template's containers are slots, and their non-template content is data. The main text comes from the innermost
   slot that holds most of the prose (non-link text) across the host.
4. Pages whose layout is too rare for the host's template are also treated as a separate host. That layout's template
   continues the search from the slot selected by the host's template.

All host-level statistics are sums over pages, so no step has to collect all pages of a host.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.llm.batches import decoded, map_texts, chunk_by_weight
from tickframe.llm.html_tokens import (
    ARTICLE,
    CONTAINER,
    PAGE_SCHEMA,
    TEXT,
    TITLE,
    read_page,
)
from tickframe.llm.urls import host
from tickframe.operators.lookup import lookup_join
from tickframe.workspace import materialize

# Tolerate a class being out of order on a few malformed pages.
_MIN_VALID_FRACTION = 0.9
# A child slot replaces its parent if it holds more than this fraction of the parent's prose.
_MAIN_CONTENT_FRACTION = 0.6
# Template text in the main slot that exceeds this length is a widely duplicated article, not a notice.
_NOTICE_CHARS = 400
# A slot with this much prose outside its child containers is an article, not a wrapper shared by several layouts.
_BODY_CHARS = 200
_TOKENS_PER_BATCH = 20_000


def extract_main_text(
    pages: DataFrame, min_support: float = 0.1, min_notice_pages: int = 5
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``pages``, one line per block in page order.

    To be part of the template, a class must occur on at least two pages and on a ``min_support`` fraction of its host's
    pages. This limits the template size to ``1 / min_support`` average pages. A rarer layout with at least two pages
    gets its own template by the same rule. Template text inside the main slot is dropped if it appears with at least
    ``min_notice_pages`` distinct articles. Content marked up as a menu, ad, form, comment or similar boilerplate is
    always excluded; this is the only signal available for a single-page host.

    Null, empty or textless ``html`` produces empty text. Malformed, truncated and long pages are parsed in full. Pages
    without a host are treated as one site. Duplicate pages count once for template inference, but each gets an output
    row. Empty input returns no rows, and extra columns are ignored.
    """
    page_col = map_texts(
        "html",
        lambda: lambda batch: [read_page(decoded(html)) for html in batch],
        PAGE_SCHEMA,
    )
    parsed = pages.select(
        col("page_id").cast("long"),
        "url",
        host("url").alias("host"),
        page_col.alias("page"),
    )
    parsed = parsed.select("page_id", "url", "host", "page.*")
    parsed = materialize(parsed.withColumn("content", xxhash64("texts")))
    structures = parsed.groupBy("host", "content").agg(
        F.min(struct("tokens", "kinds", "owners", "prose"))
    )
    distinct_pages = materialize(
        structures.toDF("host", "content", "page").select("host", "content", "page.*")
    )
    layout_levels = list(_iter_rare_layout_pages(distinct_pages, min_support))
    inference_pages = reduce(
        DataFrame.unionByName,
        (level.drop("outer") for level in layout_levels),
        distinct_pages,
    )
    template = materialize(infer_templates(inference_pages, min_support))
    notices = template.where(
        col("is_text") & (col("support") >= min_notice_pages)
    ).select("host", "token")
    token_lookup = materialize(
        _compute_avg_slot_prose(inference_pages, template).unionByName(
            notices, allowMissingColumns=True
        )
    )
    enriched = _with_host_lookup(
        parsed, token_lookup, col("prose"), "page_id"
    ).withColumn("guides", array("host_table"))
    for level in layout_levels:
        layouts = level.select(
            col("outer").alias("host"), "content", col("host").alias("layout")
        )
        enriched = lookup_join(
            enriched.drop("host_table"),
            layouts,
            ["host", "content"],
            ["page_id"],
            "left",
        )
        enriched = enriched.drop("host").withColumnRenamed("layout", "host")
        enriched = _with_host_lookup(enriched, token_lookup, col("prose"), "page_id")
        enriched = enriched.withColumn("guides", concat("guides", array("host_table")))
    return _map_pages(
        enriched.drop("host_table"),
        _extract_page_text,
        "page_id long, url string, text string",
    )


def _iter_rare_layout_pages(
    pages: DataFrame, min_support: float
) -> Iterator[DataFrame]:
    """Yield the pages that share a container too rare for their host's template, then repeat on that subset.

    A page's most frequent rare container identifies its layout, so optional sections don't split a layout. The layout
    key becomes ``host``, and the previous host moves to ``outer``. Each level has less than a ``min_support`` fraction
    of the previous level's pages per host.
    """
    container_tokens = array_distinct(
        F.filter("tokens", lambda _, idx: col("kinds")[idx] >= CONTAINER)
    )
    support_threshold = (count("*") * min(min_support, 1)).alias("needed")
    while True:
        containers = pages.select(
            "host", "content", explode(container_tokens).alias("token")
        )
        shared_containers = (
            containers.groupBy("host", "token")
            .agg(count("*").alias("support"))
            .where("support > 1")
        )
        with_threshold = lookup_join(
            shared_containers,
            pages.groupBy("host").agg(support_threshold),
            ["host"],
            ["token"],
        )
        rare_containers = materialize(
            with_threshold.where("support < needed").drop("needed")
        )
        if rare_containers.isEmpty():
            return
        by_page = lookup_join(
            containers, rare_containers, ["host", "token"], ["content"]
        ).groupBy("host", "content")
        with_layout = pages.join(
            by_page.agg(F.max(struct("support", "token")).alias("mark")),
            ["host", "content"],
        )
        rekeyed = with_layout.withColumn("outer", col("host")).withColumn(
            "host", concat_ws("/", "outer", "mark.token")
        )
        pages = materialize(rekeyed.drop("mark"))
        yield pages


def infer_templates(pages: DataFrame, min_support: float) -> DataFrame:
    """Return ``host``, ``token``, ``is_text``, ``vector`` and ``support`` for every token in a valid class.

    ``pages`` must have the fields of ``html_tokens.PAGE_SCHEMA``, with one row per ``host`` and ``content``.
    """
    classes = materialize(_find_frequent_classes(pages, min_support))
    with_classes = _with_host_lookup(
        pages.select("host", "content", "tokens"), classes, struct("support", "vector")
    )
    orders = _map_pages(
        with_classes, _hash_class_orders, "host string, vector long, ordering long"
    )
    by_class = (
        orders.groupBy("host", "vector", "ordering").count().groupBy("host", "vector")
    )
    valid_fractions = by_class.agg(
        (F.max(when(isnotnull("ordering"), col("count"))) / F.sum("count")).alias(
            "share"
        )
    )
    return classes.join(
        valid_fractions.where(col("share") >= _MIN_VALID_FRACTION),
        ["host", "vector"],
        "left_semi",
    )


def _find_frequent_classes(pages: DataFrame, min_support: float) -> DataFrame:
    """Return the tokens of equivalence classes that meet the support threshold and contain markup.

    An occurrence vector is encoded as the sum of each count times its page hash, so aggregation order doesn't matter.
    """
    page_hash = xxhash64("content").cast("decimal(20)").alias("page_hash")
    occurrences = pages.select(
        "host", page_hash, inline(arrays_zip("tokens", "kinds")).alias("token", "kind")
    )
    distinct_page_tokens = pages.select(
        "host", explode(array_distinct("tokens")).alias("token"), lit(1).alias("pages")
    )
    token_stats = (
        occurrences.unionByName(distinct_page_tokens, allowMissingColumns=True)
        .groupBy("host", "token")
        .agg(
            xxhash64(F.sum("page_hash")).alias("vector"),
            F.sum("pages").alias("support"),
            (F.max("kind") == TEXT).alias("is_text"),
        )
    )
    support_threshold = greatest(least(count("*"), lit(2)), count("*") * min_support)
    candidates = materialize(token_stats.where(~col("is_text") | (col("support") > 1)))
    with_threshold = lookup_join(
        candidates,
        pages.groupBy("host").agg(support_threshold.alias("needed")),
        ["host"],
        ["token"],
    )
    # A text-only class is a line shared by some articles, not part of the template.
    has_markup = expr("NOT bool_and(is_text) OVER (PARTITION BY host, vector)")
    frequent_tokens = with_threshold.where("support >= needed").withColumn(
        "has_markup", has_markup
    )
    return frequent_tokens.where("has_markup").drop("needed", "has_markup")


def _hash_class_orders(page: dict) -> Iterator[tuple]:
    """Yield a hash of the token order for each class on the page, or None if it is out of order or improperly nested.

    When two classes overlap without nesting, the less frequent one is marked invalid.
    """
    class_by_token = {
        token: (entry["support"], entry["vector"])
        for token, entry in page["host_table"]
    }
    tokens = [token for token in page["tokens"] if token in class_by_token]
    orders = defaultdict(list)
    for token in dict.fromkeys(tokens):
        orders[class_by_token[token]].append(token)
    seen_counts = Counter()
    open_classes = []
    invalid_classes = set()
    for token in tokens:
        class_key = class_by_token[token]
        idx = seen_counts[class_key] % len(orders[class_key])
        seen_counts[class_key] += 1
        if token != orders[class_key][idx]:
            invalid_classes.add(class_key)
        if idx == 0:
            open_classes.append(class_key)
        invalid_classes.update(
            min(class_key, inner_key)
            for inner_key in open_classes[open_classes.index(class_key) + 1 :]
        )
        if idx == len(orders[class_key]) - 1:
            open_classes.remove(class_key)
    for class_key, order in orders.items():
        yield page["host"], class_key[1], (
            None if class_key in invalid_classes else hash(tuple(order))
        )


def _compute_avg_slot_prose(pages: DataFrame, template: DataFrame) -> DataFrame:
    """Average each slot's ``prose`` length, including nested slots, over the pages that contain it."""
    enriched = _with_host_lookup(pages, template, col("support"))
    slot_prose = _map_pages(
        enriched, _iter_filled_slots, "host string, token long, prose double"
    )
    return slot_prose.groupBy("host", "token").agg(
        F.round(avg("prose"), 3).alias("prose")
    )


def _iter_filled_slots(page: dict) -> Iterator[tuple]:
    """Yield each slot's prose length, averaged over occurrences for repeated slots such as comments or teasers."""
    template = dict(page["host_table"])
    tokens = page["tokens"]
    parents = page["owners"]
    token_counts = Counter(tokens)
    prose_by_slot = defaultdict(float)
    prose_lengths = [
        0 if token in template else length
        for token, length in zip(tokens, page["prose"])
    ]
    for idx in reversed(range(len(tokens))):
        kind, token = page["kinds"][idx], tokens[idx]
        if kind > CONTAINER or (kind == CONTAINER and (token in template or not idx)):
            prose_lengths[idx] /= token_counts[token]
            prose_by_slot[token] += prose_lengths[idx]
        if idx:
            prose_lengths[parents[idx]] += prose_lengths[idx]
    return ((page["host"], token, length) for token, length in prose_by_slot.items())


def _extract_page_text(page: dict) -> Iterator[tuple]:
    """Yield the page's ID, URL and main text.

    ``guides`` holds the lookups of slots and notices: the host's first, then those of the page's increasingly rare
    layouts.
    """
    (token_lookup, *layout_lookups), tokens, parents = (
        map(dict, page["guides"]),
        page["tokens"],
        page["owners"],
    )
    slot = _find_main_slot(page, token_lookup)
    for layout_lookup in filter(None, layout_lookups):
        token_lookup |= layout_lookup
        body_lengths = (
            n
            for token, parent, n in zip(tokens, parents, page["prose"])
            if parent == slot and token not in token_lookup
        )
        if not slot or sum(body_lengths) < _BODY_CHARS:
            slot = _find_main_slot(
                page, layout_lookup, slot if layout_lookup.get(tokens[slot]) else 0
            )
    in_main_slot = []
    for token, parent in zip(tokens, parents):
        in_main_slot.append(
            token == tokens[slot] or (parent >= 0 and in_main_slot[parent])
        )
    keep_links = page["kinds"][slot] == ARTICLE
    blocks = [
        (text, token in token_lookup)
        for token, text, prose_length, is_inside in zip(
            tokens, page["texts"], page["prose"], in_main_slot
        )
        if is_inside and text and (prose_length or keep_links)
    ]
    drop_notices = (
        sum(len(text) for text, is_template in blocks if is_template) <= _NOTICE_CHARS
    )
    yield page["page_id"], page["url"], "\n".join(
        text for text, is_template in blocks if not (is_template and drop_notices)
    )


def _find_main_slot(
    page: dict, token_lookup: dict[int, float | None], start_slot: int = 0
) -> int:
    """Return the token index of the main content slot.

    Descend from ``start_slot``, or from the best candidate according to the markup, stopping at an article or a slot
    with a title. Repeated sibling articles are teasers, so they are treated as plain containers.
    """
    tokens = page["tokens"]
    parents = page["owners"]
    token_counts = Counter(page["tokens"])
    kinds = [
        kind if token_counts[token] == 1 else min(kind, CONTAINER)
        for token, kind in zip(tokens, page["kinds"])
    ]
    prose_lengths = {
        idx: token_lookup.get(token) or 0
        for idx, token in enumerate(tokens)
        if kinds[idx] >= CONTAINER
    }
    titled_slots = {
        parent for kind, parent in zip(kinds, parents) if kind == TITLE and parent
    }
    slot = start_slot or max(
        prose_lengths, key=lambda idx: (kinds[idx], prose_lengths[idx])
    )
    for idx in prose_lengths:
        if kinds[slot] == ARTICLE or slot in titled_slots:
            break
        if (
            parents[idx] == slot
            and prose_lengths[idx] > _MAIN_CONTENT_FRACTION * prose_lengths[slot]
        ):
            slot = idx
    return slot


def _with_host_lookup(
    pages: DataFrame, entries: DataFrame, value: Column, salt_col: str = "content"
) -> DataFrame:
    """Add a ``host_table`` column that maps ``token`` to ``value`` for the ``entries`` of each page's host."""
    lookup_map = map_from_entries(collect_list(struct("token", value))).alias(
        "host_table"
    )
    joined = lookup_join(
        pages, entries.groupBy("host").agg(lookup_map), ["host"], [salt_col], "left"
    )
    return joined.withColumn("host_table", coalesce("host_table", create_map()))


def _map_pages(
    pages: DataFrame, function: Callable[[dict], Iterator[tuple]], schema: str
) -> DataFrame:
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    return pages.mapInArrow(
        partial(_map_page_batches, function=function, row_type=row_type), schema
    )


def _map_page_batches(
    batches: Iterator[pa.RecordBatch], function: Callable, row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_weight(
            batch["tokens"].value_lengths().to_numpy(), _TOKENS_PER_BATCH
        ):
            rows = [row for page in batch[chunk].to_pylist() for row in function(page)]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
