"""Match owners by contact details and name similarity, and pets by microchip number.

The per-group ``collect_set`` results are small because they are bounded by the number of source systems.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from pawledger.functions.values import empty_to_null, folded, parse_as_type
from pawledger.operators.graph import connected_components
from pawledger.operators.joins import look_up
from pawledger.operators.similarity import find_similar_texts
from pawledger.plans.silver.derived import Silver
from pawledger.plans.silver.model import PETS, VISITS
from pawledger.storage import materialize

MIN_PHONE_DIGITS = 7

_BLOCKING_KEY = ["born", "owner_state"]


def _distinct_owner_details(exports: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct historical values of ``columns`` per ``owner``, a struct of source system and owner ID."""
    details = (
        exports.filter("owner_id IS NOT NULL")
        .select("source_system", "owner_id", *columns)
        .distinct()
    )
    return details.select(struct("source_system", "owner_id").alias("owner"), *columns)


def _normalized_contacts() -> Column:
    """Return an array of the normalized email and phone, with nulls for invalid values and repeated-digit placeholders."""
    digits = regexp_replace("owner_phone", "[^0-9]", "")
    is_valid_phone = (length(digits) >= MIN_PHONE_DIGITS) & (
        replace(digits, substring(digits, 1, 1)) != ""
    )
    return array(
        when(col("owner_email").contains("@"), folded("owner_email")),
        when(is_valid_phone, digits),
    )


def resolve_households(exports: DataFrame) -> DataFrame:
    """Cluster owners that are transitively connected by a shared email or phone in any record version.

    Owners that share a contact are linked to the one with the minimum key rather than pairwise, so the
    number of edges is linear in the number of owners per contact.
    """
    details = _distinct_owner_details(exports, "owner_email", "owner_phone")
    details = materialize(
        details.select("owner", _normalized_contacts().alias("contacts"))
    )
    contacts = details.select("owner", explode("contacts").alias("contact")).filter(
        "contact IS NOT NULL"
    )
    hubs = contacts.groupBy("contact").agg(
        F.min("owner").alias("hub"), F.max("owner").alias("last")
    )
    edges = look_up(contacts, hubs.filter("hub <> last"), ["contact"], "inner").select(
        "owner", "hub"
    )
    components = connected_components(edges).toDF("owner", "head")

    sources = array_union(
        collect_set("owner.source_system"), array("head.source_system")
    )
    clusters = components.groupBy("head").agg(
        count("*").alias("others"), size(sources).alias("sources")
    )
    members = details.select("owner").distinct().join(components, "owner", "left")
    return look_up(
        members.withColumn("head", coalesce("head", "owner")), clusters, ["head"]
    ).select(
        "owner.*",
        col("head.source_system").alias("cluster_source_system"),
        col("head.owner_id").alias("cluster_owner_id"),
        (zeroifnull("others") + 1).alias("cluster_size"),
        coalesce("sources", lit(1)).cast("bigint").alias("source_count"),
    )


def find_similar_owners(exports: DataFrame, chunk_size: int = 256) -> DataFrame:
    """Find owner pairs with the same birth date and state and a name edit distance of at most two, in any version.

    Fuzzy matching runs on distinct names, and owners are joined only to the names that match. Owners with the
    same name are paired in chunks of about ``chunk_size``, which affects the work per task but not the result.
    """
    first_name, last_name = (
        empty_to_null(trim(column))
        for column in ("owner_first_name", "owner_last_name")
    )
    full_name = lower(concat(first_name, lit(" "), last_name))
    owner_names = materialize(
        _distinct_owner_details(
            exports, "owner_first_name", "owner_last_name", "owner_dob", "owner_state"
        )
        .select(
            "owner",
            parse_as_type("owner_dob", "date").alias("born"),
            "owner_state",
            full_name.alias("name"),
        )
        .dropna()
        .distinct()
    )
    return (
        generate_owner_pairs(owner_names, chunk_size)
        .groupBy(
            least("one", "other").alias("low"), greatest("one", "other").alias("high")
        )
        .agg(F.min("edit_distance").alias("edit_distance"))
        .select("low.*", "high.*", "edit_distance")
        .toDF(
            "left_source_system",
            "left_owner_id",
            "right_source_system",
            "right_owner_id",
            "edit_distance",
        )
    )


def generate_owner_pairs(owner_names: DataFrame, chunk_size: int) -> DataFrame:
    """Return owner pairs (``one``, ``other``) with identical or similar names, and their ``edit_distance``.

    Adaptive query execution sizes tasks by input, so one task would generate all pairs for a few thousand owners
    with the same name. To avoid this skew, each chunk pair is one row, and rows are repartitioned before exploding.
    """
    name_counts = (
        owner_names.groupBy(*_BLOCKING_KEY, "name")
        .count()
        .withColumn("chunks", ceil(col("count") / chunk_size))
    )
    owner_chunks = materialize(
        look_up(owner_names, name_counts, [*_BLOCKING_KEY, "name"], "inner")
        .groupBy(
            *_BLOCKING_KEY,
            "name",
            "count",
            pmod(xxhash64("owner"), "chunks").alias("chunk"),
        )
        .agg(collect_list("owner").alias("owners"))
    )
    shared_names = owner_chunks.filter("count > 1")
    exact_matches = shared_names.selectExpr(
        *_BLOCKING_KEY, "name AS left_text", "name AS right_text", "0 AS edit_distance"
    ).distinct()
    pairs = find_similar_texts(owner_names, _BLOCKING_KEY, "name").unionByName(
        exact_matches
    )
    num_partitions = int(
        owner_names.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    for side in ("left", "right"):
        name_key = [*_BLOCKING_KEY, f"{side}_text"]
        chunk_ids = owner_chunks.select(*_BLOCKING_KEY, "name", "chunk").toDF(
            *name_key, f"{side}_chunk"
        )
        pairs = look_up(pairs, chunk_ids, name_key, "inner")
    for side in ("left", "right"):
        chunk_key = [*_BLOCKING_KEY, f"{side}_text", f"{side}_chunk"]
        pairs = look_up(
            pairs,
            owner_chunks.select(*_BLOCKING_KEY, "name", "chunk", "owners").toDF(
                *chunk_key, side
            ),
            chunk_key,
            "inner",
        )
    return (
        pairs.repartition(
            num_partitions,
            *_BLOCKING_KEY,
            "left_text",
            "right_text",
            "left_chunk",
            "right_chunk",
        )
        .select("right", "edit_distance", explode("left").alias("one"))
        .select("one", explode("right").alias("other"), "edit_distance")
        .filter("one < other OR (one > other AND edit_distance > 0)")
    )


def find_pets_sharing_microchip(silver: Silver) -> DataFrame:
    """Return pets that share a microchip number, with each group's earliest registered pet and total visit count.

    Microchip numbers that contain no digits are treated as placeholders and ignored.
    """
    chipped_pets = (
        silver.read(PETS, "microchip_number", "created_at")
        .filter(col("microchip_number").rlike("[0-9]"))
        .select(
            *PETS.natural_key, "created_at", folded("microchip_number").alias("chip")
        )
    )
    visit_counts = (
        silver.read(VISITS, "pet_id")
        .groupBy(PETS.natural_key)
        .agg(count("*").alias("visits"))
    )
    pets = materialize(chipped_pets.join(visit_counts, PETS.natural_key, "left"))
    chip_stats = pets.groupBy("chip").agg(
        count("*").alias("id_count"),
        size(collect_set("source_system")).cast("bigint").alias("source_count"),
        F.min(
            struct(isnull("created_at"), "created_at", "source_system", "pet_id")
        ).alias("main"),
        zeroifnull(F.sum("visits")).alias("combined_visits"),
    )
    return look_up(pets, chip_stats.filter("id_count > 1"), ["chip"], "inner").select(
        "source_system",
        "pet_id",
        "chip",
        "id_count",
        "source_count",
        col("main.source_system").alias("main_source_system"),
        col("main.pet_id").alias("main_pet_id"),
        "combined_visits",
    )
