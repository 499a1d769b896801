"""Mix sources according to target weights, where a document may belong to multiple sources.

Documents are aggregated by membership pattern, the set of sources they belong to. A minimum-cost flow allocates each
pattern's tokens to the quotas of its sources. Each additional pass over a pattern costs more than the previous one,
so tokens are repeated as little and as evenly as the quotas allow. Each pattern then contributes full passes over its
documents, plus a seeded sample for the remainder.

Only one row per pattern is collected to the driver. A pattern's n documents are split into blocks of about sqrt(n),
and only one of those blocks is ever loaded by a task, so a source may make up any share of the corpus.
"""

import json
import math
from collections import Counter, deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from pawledger.llm.frames import (
    pack_columns,
    create_literal_df,
    clean_text,
    unpack_columns,
    split_words,
)
from pawledger.llm.workers import configure_workers
from pawledger.operators.joins import look_up
from pawledger.storage import materialize

Source = str | None
Pattern = tuple[Source, ...]
Weights = Mapping[Source, float]

# The plan has one row per pattern and must be small enough to solve on the driver and broadcast.
MAX_PATTERNS = 100_000

# Number of times the per-token cost increases during each pass over a pattern.
COST_STEPS_PER_PASS = 8

_MIN_BLOCK_SIZE = 256


@dataclass(frozen=True)
class MixResult:
    """The output of ``mix_sources``.

    - ``documents``: every input row with its ``size`` and its number of ``copies`` in the mix.
    - ``quotas``: one row per ``source``, with its ``source_size``, its ``target`` and the tokens ``routed`` to it.
    - ``routes``: the ``tokens`` allocated to each ``source`` from documents that belong to exactly these ``sources``.
    """

    documents: DataFrame
    quotas: DataFrame
    routes: DataFrame

    def repeated(self) -> DataFrame:
        """Return the mixed corpus, with each row of ``documents`` repeated ``copies`` times."""
        exploded_copies = explode(array_repeat(lit(True), col("copies")))
        return unpack_columns(pack_columns(self.documents, each_copy=exploded_copies))


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    memberships: Column | None = None,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> MixResult:
    """Compute how many copies of each document to sample so that the sources split the token budget by weight.

    ``memberships`` is an array of source names and defaults to just ``source``; ``size`` defaults to the word count.
    ``weights`` may be a callable that receives the sources in code point order, nulls last. A source without a weight
    gets no tokens. The budget is ``budget_share`` of the total size. Each target is capped at ``max_copies`` times its
    source's size, and the excess is redistributed to the other sources. The combined targets of overlapping sources
    may still exceed the available tokens, in which case ``routed`` is below ``target``. Raises ``ValueError`` if there
    are more than ``MAX_PATTERNS`` patterns.

    Null is treated as a regular source. A null text or size counts as size 0, and the row is sampled like any other.
    Rows without memberships are never sampled. Rows with the same id and text are sampled together, and all of them
    count towards the budget. Texts are never truncated: a very long one is either included in full or skipped in
    favour of shorter ones. The result is deterministic given the rows and the seed. Empty input gives empty output.
    Other columns pass through unless an output column has the same name.
    """
    spark = docs.sparkSession
    memberships = array("source") if memberships is None else memberships
    packed_docs = pack_columns(
        docs,
        pattern=coalesce(
            to_json(array_sort(array_distinct(memberships.cast("array<string>")))),
            lit("[]"),
        ),
        size=greatest(
            F.size(split_words(clean_text())) if size is None else size, lit(0)
        ).cast("bigint"),
        draw=xxhash64(lit(seed), "doc_id", "text"),
    )
    doc_metadata = materialize(packed_docs.select("pattern", "size", "draw"))
    patterns = doc_metadata.groupBy("pattern").agg(
        F.sum("size").alias("tokens"), count("*").alias("rows")
    )
    totals = {
        tuple(json.loads(row.pattern)): row
        for row in sorted(patterns.take(MAX_PATTERNS + 1))
    }
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"The documents have more than {MAX_PATTERNS} patterns of membership"
        )

    supply = {pattern: row.tokens for pattern, row in totals.items()}
    source_sizes: Counter[Source] = Counter()
    for pattern, tokens in supply.items():
        source_sizes.update(dict.fromkeys(pattern, tokens))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    targets = compute_capped_targets(
        source_sizes, weights, Fraction(budget_share) * sum(supply.values()), max_copies
    )
    flows = min_cost_flow(
        supply,
        {source: round(target) for source, target in targets.items()},
        max_copies,
    )

    allocated: Counter[Pattern] = Counter()
    for pattern_flows in flows.values():
        allocated.update(pattern_flows)
    plan = create_literal_df(
        spark,
        (
            _build_pattern_plan(row.pattern, row.rows, row.tokens, allocated[pattern])
            for pattern, row in totals.items()
        ),
        "pattern string, blocks bigint, passes int, rest bigint",
    )
    quotas = (
        {
            "source": name,
            "source_size": source_sizes[name],
            "target": float(target),
            "routed": flows[name].total(),
        }
        for name, target in targets.items()
    )
    routes = (
        {"sources": pattern, "source": source, "tokens": tokens}
        for source, pattern_flows in flows.items()
        for pattern, tokens in (+pattern_flows).items()
    )
    return MixResult(
        unpack_columns(_with_copies(packed_docs, doc_metadata, plan), "size", "copies"),
        create_literal_df(
            spark,
            quotas,
            "source string, source_size bigint, target double, routed bigint",
        ),
        create_literal_df(
            spark, routes, "sources array<string>, source string, tokens bigint"
        ),
    )


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: Fraction, max_copies: int
) -> dict[Source, Fraction]:
    """Split the budget by weight, capping each source at ``max_copies`` times its size and redistributing excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            budget * positive_weights[source] / remaining_weight,
            Fraction(max_copies * sizes[source]),
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def min_cost_flow(
    supply: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Source, Counter[Pattern]]:
    """Return the tokens each source receives from each pattern in a minimum-cost maximum flow.

    Uses successive shortest paths. Only the arcs into the patterns have costs, so a path costs as much as its first
    arc. All paths at one cost level are therefore saturated before each pattern's next, more expensive level is opened.
    """
    flows: dict[Source, Counter[Pattern]] = {source: Counter() for source in quotas}
    demand, allocated = dict(quotas), Counter()
    dead_ends: set[Source] = set()
    for step in range(1, max_passes * COST_STEPS_PER_PASS + 1):
        for start, tokens in supply.items():
            capacity = tokens * step // COST_STEPS_PER_PASS
            while allocated[start] < capacity and (
                path := _find_augmenting_path(start, flows, demand, dead_ends)
            ):
                reverse_arcs = [
                    (pattern, source)
                    for (_, source), (pattern, _) in zip(path, path[1:])
                ]
                sink = path[-1][1]
                bottleneck = min(
                    capacity - allocated[start],
                    demand[sink],
                    *(flows[source][pattern] for pattern, source in reverse_arcs),
                )
                for pattern, source in path:
                    flows[source][pattern] += bottleneck
                for pattern, source in reverse_arcs:
                    flows[source][pattern] -= bottleneck
                allocated[start] += bottleneck
                demand[sink] -= bottleneck
    return flows


def _find_augmenting_path(
    start: Pattern,
    flows: Mapping[Source, Counter[Pattern]],
    demand: Mapping[Source, int],
    dead_ends: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Return the forward arcs of a path from ``start`` to a source with unmet demand, using breadth-first search.

    Each pattern after the first reroutes flow away from a saturated source. Sources visited by a failed search can
    never lead to unmet demand again, so they are added to ``dead_ends``.
    """
    visited: set[Source] = set()
    queue = deque([(start, [])])
    while queue:
        pattern, path = queue.popleft()
        for source in pattern:
            if source in visited or source in dead_ends:
                continue
            visited.add(source)
            extended_path = [*path, (pattern, source)]
            if demand[source]:
                return extended_path
            queue.extend(
                (next_pattern, extended_path)
                for next_pattern, tokens in flows[source].items()
                if tokens
            )
    dead_ends |= visited
    return []


def _build_pattern_plan(
    pattern: str, num_rows: int, total_tokens: int, allocated_tokens: int
) -> dict[str, object]:
    passes, remainder = divmod(allocated_tokens, max(total_tokens, 1))
    num_blocks = math.ceil(num_rows / max(math.isqrt(num_rows), _MIN_BLOCK_SIZE))
    return {
        "pattern": pattern,
        "blocks": num_blocks,
        "passes": passes,
        "rest": remainder,
    }


def _with_copies(
    packed_docs: DataFrame, doc_metadata: DataFrame, plan: DataFrame
) -> DataFrame:
    """Add ``copies``: the number of full passes, plus one for rows sampled to cover the remainder.

    The sample is every block before the cutoff block, where the remainder runs out, plus a subset of that block.
    """
    block = pmod("draw", "blocks")
    by_block = doc_metadata.join(broadcast(plan), "pattern").groupBy(
        *plan.columns, block.alias("last_block")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("pattern").orderBy("last_block")
    ) - col("tokens")
    block_budgets = by_block.agg(F.sum("size").alias("tokens")).withColumn(
        "room", col("rest") - preceding_tokens
    )
    cutoff_candidates = block_budgets.filter("room <= tokens")
    cutoff = F.min(struct("last_block", "room", "blocks", "passes")).alias("last")
    cutoffs = broadcast(
        materialize(
            cutoff_candidates.groupBy("pattern").agg(cutoff).select("pattern", "last.*")
        )
    )

    configure_workers(doc_metadata.sparkSession)
    cutoff_rows = doc_metadata.join(cutoffs, "pattern").filter(
        (block == col("last_block")) & (col("room") > 0)
    )
    candidates = cutoff_rows.groupBy("pattern", "room", "draw").agg(
        F.sum("size").alias("size")
    )
    sampled = materialize(
        candidates.groupBy("pattern").applyInArrow(
            _select_from_block, "pattern string, draw bigint"
        )
    )

    flagged = look_up(
        packed_docs.join(cutoffs, "pattern"),
        sampled.withColumn("is_picked", lit(True)),
        ["pattern", "draw"],
    )
    has_extra_copy = (block < col("last_block")) | col("is_picked").isNotNull()
    return flagged.withColumn("copies", col("passes") + has_extra_copy.cast("int"))


def _select_from_block(block: pa.Table) -> pa.Table:
    ordered = block.sort_by("draw")
    selected = greedy_subset_sum(
        ordered["size"].to_pylist(), ordered["room"][0].as_py()
    )
    return ordered.select(["pattern", "draw"]).take(pa.array(selected, pa.int64()))


def greedy_subset_sum(sizes: Sequence[int], target: int) -> list[int]:
    """Return the indices of sizes that sum to approximately ``target``, using first-fit in input order.

    Two variants are also tried: adding the smallest skipped item to the result, and rerunning first-fit with that
    item first. The subset whose total is closest to ``target`` is returned.
    """

    def first_fit(order: Sequence[int]) -> list[int]:
        selected, remaining = [], target
        for i in order:
            if sizes[i] <= remaining:
                selected.append(i)
                remaining -= sizes[i]
        return selected

    indices = range(len(sizes))
    candidates = [baseline := first_fit(indices)]
    if skipped := sorted(set(indices) - set(baseline)):
        smallest = min(skipped, key=sizes.__getitem__)
        candidates += [
            [*baseline, smallest],
            first_fit([smallest, *indices[:smallest], *indices[smallest + 1 :]]),
        ]
    return min(
        candidates, key=lambda subset: abs(target - sum(sizes[i] for i in subset))
    )
