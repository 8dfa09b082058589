"""Find the earlier message that best matches each quote, equivalent to an exhaustive comparison.

Most quotes are resolved by passages unique to one message. The rest are scored against every
message containing their rarest passage, then progressively more passages, until the remaining
weight is too small to change the result. Identical quotes share a ``search`` key, and messages
containing the same quoted passages share a ``kind`` key, so duplicates on either side are scored
only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterline.llm.frames import attach, stored, text_digest
from musterline.operators.joins import union_all

NODES_PER_BLOCK = 4096
PROBE_GROWTH_FACTOR = 4


def _total_weight_sql(passages_expr: str) -> str:
    return f"aggregate({passages_expr}, 0L, (total, part) -> total + part.weight)"


def _digest_columns(*columns: str) -> Column:
    return text_digest(F.to_json(F.struct(*columns)))


def _candidate_struct(score: Column, node: Column) -> Column:
    """Build a candidate struct that sorts by score, with ties going to the later node."""
    return F.struct(
        score.cast("long").alias("evidence"), node.cast("long").alias("quoted")
    )


def _select_outermost_quotes(
    quotes: DataFrame, source_passages: DataFrame
) -> DataFrame:
    """Return each node's previously written ``passages`` at the outermost level that has any.

    Passages are sorted rarest first. If most of their weight is unique to the source of the first
    one, ``quoted`` is set to that node and ``passages`` is null.
    """
    passage_stats = source_passages.groupBy("scope", "passage").agg(
        F.min("node").alias("earliest"), F.count("*").alias("authors")
    )
    # Use a minimum weight of 1 so that even a very common passage can break a tie.
    weight = F.expr("greatest(1024 * size div authors, 1)").alias("weight")
    passage_struct = F.struct("level", "authors", "passage", weight, "earliest")
    unique_weight = _total_weight_sql(
        "filter(passages, it -> it.authors = 1 AND it.earliest = passages[0].earliest)"
    )
    quoted = F.expr(
        f"if(2 * {unique_weight} > {_total_weight_sql('passages')}, passages[0].earliest, NULL)"
    )
    return (
        attach(quotes, stored(passage_stats), ["scope", "passage"])
        .where("earliest < node")
        .groupBy("scope", "node")
        .agg(F.sort_array(F.collect_list(passage_struct)).alias("known"))
        .selectExpr(
            "scope",
            "node",
            "filter(known, it -> it.level = known[0].level) AS passages",
        )
        .withColumn("quoted", quoted)
        .withColumn("passages", F.expr("if(quoted IS NULL, passages, NULL)"))
    )


def _find_candidate_sources(
    source_passages: DataFrame, pending: DataFrame
) -> DataFrame:
    """Return each ``node`` that wrote pending passages, with those (``held``) and its ``kind``."""
    pending_passages = pending.select(
        "scope", F.explode("passages.passage").alias("passage")
    ).distinct()
    return (
        attach(source_passages, stored(pending_passages), ["scope", "passage"])
        .groupBy("scope", "node")
        .agg(F.sort_array(F.collect_list("passage")).alias("held"))
        .withColumn("kind", _digest_columns("scope", "held"))
    )


def _group_sources_by_kind(sources: DataFrame) -> DataFrame:
    return sources.groupBy("kind", "scope", "held").agg(
        F.min("node").alias("earliest"), F.count("*").alias("members")
    )


def _plan_searches(pending: DataFrame, max_probes: int) -> DataFrame:
    """Add the ``search`` key and ``probes``, the count of next passages whose sources could win."""
    probes = F.aggregate(
        F.slice("passages", 1, max_probes),
        F.struct(
            F.lit(0).alias("probes"),
            F.expr(_total_weight_sql("passages")).alias("rest"),
        ),
        lambda acc, passage: F.struct(
            (acc["probes"] + (acc["rest"] >= F.col("evidence")).cast("int")).alias(
                "probes"
            ),
            (acc["rest"] - passage["weight"]).alias("rest"),
        ),
    )["probes"]
    search_key = _digest_columns("scope", "probes", "passages.passage")
    return pending.withColumn("probes", probes).withColumn("search", search_key)


def _score_candidates(queries: DataFrame, source_groups: DataFrame) -> DataFrame:
    """Score each ``search``, over all its passages, against each ``kind`` that matches a probe."""
    searches = stored(
        queries.groupBy("search", "scope", "probes").agg(
            F.first("passages").alias("passages"),
            F.max("node").alias("latest"),
            F.count("*").alias("askers"),
        )
    )
    passage_index = source_groups.select(
        "kind", "scope", "earliest", F.explode("held").alias("passage")
    )
    # Shared passages preserve the quote's order, so their weights can be summed in one pass.
    partial_match_score = F.aggregate(
        "passages",
        F.expr("struct(0 AS met, 0L AS total)"),
        lambda acc, passage: F.when(
            F.get("shared", acc["met"]) == passage["passage"],
            F.struct(
                (acc["met"] + 1).alias("met"),
                (acc["total"] + passage["weight"]).alias("total"),
            ),
        ).otherwise(acc),
    )["total"]
    full_match_score = F.when(
        F.size("shared") == F.size("passages"), F.expr(_total_weight_sql("passages"))
    )
    return (
        searches.withColumn(
            "passage", F.expr("explode(slice(passages.passage, 1, probes))")
        )
        .join(passage_index, ["scope", "passage"])
        .where("earliest < latest")
        .select("search", "kind")
        .distinct()
        .transform(attach, source_groups.select("kind", "held", "members"), ["kind"])
        .transform(attach, searches.select("search", "passages", "askers"), ["search"])
        .withColumn("shared", F.array_intersect("passages.passage", "held"))
        .select(
            "search",
            "kind",
            "members",
            "askers",
            full_match_score.otherwise(partial_match_score).alias("evidence"),
        )
    )


def _build_timelines(
    scored: DataFrame, queries: DataFrame, sources: DataFrame
) -> DataFrame:
    """Build timelines, keyed by ``line``, of candidate rows (``offer``) and query rows (``bonus``).

    A query adds its bonus to the best candidate's score. For each search and kind pair, the side
    with fewer nodes is copied to the other's timeline. The row count for many identical quotes of
    many identical messages is therefore the sum of their counts rather than the product.
    """
    node = F.col("node")
    search_key = F.col("search").alias("line")
    kind_key = F.col("kind").alias("line")
    scored_sources = scored.where("members <= askers").join(
        sources.select("kind", "node"), "kind"
    )
    scored_queries = scored.where("members > askers").join(
        queries.select("search", "node"), "search"
    )
    return union_all(
        queries.select(search_key, node, F.lit(0).alias("bonus")),
        scored_sources.select(
            search_key, node, _candidate_struct(F.col("evidence"), node).alias("offer")
        ),
        sources.select(
            kind_key, node, _candidate_struct(F.lit(0), node).alias("offer")
        ),
        scored_queries.select(kind_key, node, F.col("evidence").alias("bonus")),
    )


def _find_best_preceding_candidate(timelines: DataFrame) -> DataFrame:
    """Return the ``best`` earlier candidate for each query node.

    Long timelines are partitioned into blocks to spread them across tasks.
    """

    def max_preceding(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("offer").over(window.rangeBetween(Window.unboundedPreceding, -1))

    events = timelines.withColumn("block", F.expr(f"node div {NODES_PER_BLOCK}"))
    block_prefix_max = (
        events.groupBy("line", "block")
        .agg(F.max("offer").alias("offer"))
        .select("line", "block", max_preceding("block", "line").alias("carried"))
    )
    best = _candidate_struct(
        F.col("seen.evidence") + F.col("bonus"), F.col("seen.quoted")
    )
    return (
        events.join(block_prefix_max, ["line", "block"])
        .withColumn(
            "seen", F.greatest("carried", max_preceding("node", "line", "block"))
        )
        .where("bonus IS NOT NULL AND seen IS NOT NULL")
        .groupBy("node")
        .agg(F.max(best).alias("best"))
    )


def _probe_passages(
    pending: DataFrame, max_probes: int, sources: DataFrame, source_groups: DataFrame
) -> DataFrame:
    """Score the sources of up to ``max_probes`` more passages per quote, then drop those passages.

    Every message containing one is scored in this round, so later candidates are unaffected.
    """
    queries = _plan_searches(pending, max_probes)
    timelines = stored(
        _build_timelines(
            stored(_score_candidates(queries, source_groups)), queries, sources
        )
    )
    return (
        queries.join(_find_best_preceding_candidate(timelines), "node")
        .withColumn(
            "best",
            F.greatest("best", _candidate_struct(F.col("evidence"), F.col("quoted"))),
        )
        .withColumn("passages", F.expr("slice(passages, probes + 1, size(passages))"))
        .select("scope", "node", "passages", "best.*")
        .withColumn("settled", F.expr(f"evidence > {_total_weight_sql('passages')}"))
    )


def find_quote_sources(quotes: DataFrame, source_passages: DataFrame) -> DataFrame:
    """Return the best ``quoted`` node for each ``node`` quoting an earlier one in its ``scope``.

    ``source_passages`` has one row per ``scope``, ``node`` and original ``passage``. ``quotes`` has
    one row per quoted passage, with its ``level`` and ``size``. Only the outermost level with an
    earlier source is used. A passage's weight is its size divided by its number of sources, and
    counts towards each of them. The node with the highest total wins, with ties going to the latest.
    """
    outermost_quotes = stored(_select_outermost_quotes(quotes, source_passages))
    resolved = outermost_quotes.where("quoted IS NOT NULL").select("node", "quoted")
    pending = outermost_quotes.where("quoted IS NULL").withColumn("evidence", F.lit(0))
    if pending.isEmpty():
        return resolved
    sources = stored(_find_candidate_sources(source_passages, pending))
    source_groups = stored(_group_sources_by_kind(sources))
    max_probes = 1
    while True:
        probed = stored(_probe_passages(pending, max_probes, sources, source_groups))
        resolved = resolved.union(probed.where("settled").select("node", "quoted"))
        pending = probed.where("NOT settled")
        if pending.isEmpty():
            return resolved
        max_probes *= PROBE_GROWTH_FACTOR
