"""Group free-text job titles into families so reports can compare similar jobs across sources."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from hireloom.entities import JOB, MERGE_KEY
from hireloom.functions.text import present
from hireloom.operators.joins import lookup
from hireloom.operators.versions import deduplicate_by_order
from hireloom.storage.scratch import materialize
from hireloom.storage.warehouse import open_warehouse

# Words that indicate seniority rather than role, ordered from the highest level to the lowest.
LEVEL_WORDS = {
    "lead": ("lead", "principal"),
    "senior": ("senior", "sr", "snr"),
    "junior": ("junior", "jr", "jnr"),
    "trainee": ("trainee", "intern", "apprentice", "graduate"),
}
STOP_WORDS = ("and", "for", "in", "of", "the")

# A word is a typo of another word one edit away if that word is at least this many times as common.
TYPO_FREQUENCY_RATIO = 10
# Valid words shorter than this often differ by one letter, so only transpositions count as typos.
SHORT_WORD_LENGTH = 6

# Minimum number of distinct roles needed as evidence for a qualifier, such as a location.
QUALIFIER_MIN_JOBS = 3
# A separator marks qualifiers if at least this share of its distinct parts contain no role word.
QUALIFIER_MIN_SHARE = 0.9

_GENDER_MARKER_PATTERN = r"\b[mfwhdx](?:/[mfwhdx])+\b"
_PART_BOUNDARY_PATTERN = r"(?=[()\[\]])|\s(?=[-–—|@]\s)"
_SEPARATOR_PATTERN = r"\A[-–—|@(\[]"
_WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}+#]*"
_LETTERS_ONLY_PATTERN = r"\A\p{L}+\z"
_COMBINING_ACCENT_PATTERN = r"[\u0300-\u036f]"
_ACCENTED_LATIN = "".join(map(chr, range(0xE0, 0x180)))
_UNACCENTED_LATIN = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LATIN
)


def assign_title_families(titles: DataFrame) -> DataFrame:
    """Assign a ``level`` and ``family`` to each distinct ``title``, given its count of ``jobs``.

    Titles are split into parts at dashes and brackets. Parts that only qualify the role, such as
    locations, become ``qualifiers``. The remaining words, lowercased and stripped of accents and
    seniority words, form the core. Rare typos are corrected against the vocabulary of all titles.
    Titles with the same core words, in any order, form a family named after its most common wording.
    """
    cores = _add_core_words(materialize(_parse(titles)))
    parsed = materialize(cores.withColumn("wording", _hash_words("core")))
    words = parsed.selectExpr("wording", "jobs", "explode(core) AS word")
    vocabulary = words.groupBy("word").agg(F.sum("jobs").alias("uses"))
    signatures = (
        lookup(words, _find_typo_corrections(vocabulary), ["word"])
        .groupBy("wording")
        .agg(
            _hash_words(sort_array(collect_set(coalesce("meant", "word")))).alias(
                "signature"
            )
        )
    )
    wording_counts = parsed.groupBy("wording", "core").agg(F.sum("jobs").alias("jobs"))
    wording_signatures = materialize(wording_counts.join(signatures, "wording"))
    family_names = deduplicate_by_order(
        wording_signatures, ["signature"], ["jobs", "core"]
    ).selectExpr("signature", "initcap(array_join(core, ' ')) AS family")
    families = lookup(wording_signatures, family_names, ["signature"]).select(
        "wording", "family"
    )
    return lookup(parsed, families, ["wording"]).select(
        "title", "level", "family", "qualifiers"
    )


def _hash_words(words: Column | str) -> Column:
    """Hash a word array to a fixed-size key that is cheap to repeat on every exploded word."""
    return md5(array_join(words, " "))


def _parse(titles: DataFrame) -> DataFrame:
    """Parse titles into ``level``, ``all`` words, and ``parts`` without stop or seniority words."""
    lowercased = regexp_replace(lower("title"), _COMBINING_ACCENT_PATTERN, "")
    normalized_df = titles.withColumn(
        "plain", translate(lowercased, _ACCENTED_LATIN, _UNACCENTED_LATIN)
    )
    excluded_words = lit(
        [*STOP_WORDS, *(word for words in LEVEL_WORDS.values() for word in words)]
    )
    raw_parts = split(
        regexp_replace("plain", _GENDER_MARKER_PATTERN, " "), _PART_BOUNDARY_PATTERN
    )

    def parse_part(text: Column) -> Column:
        words = array_except(_extract_words(text), excluded_words).alias("words")
        return struct(
            regexp_extract(text, _SEPARATOR_PATTERN, 0).alias("separator"), words
        )

    levels = [
        when(arrays_overlap("all", lit([*words])), level)
        for level, words in LEVEL_WORDS.items()
    ]
    return normalized_df.select(
        "title",
        "jobs",
        md5("title").alias("title_key"),
        _extract_words("plain").alias("all"),
        F.filter(
            transform(raw_parts, parse_part), lambda part: size(part.words) > 0
        ).alias("parts"),
    ).withColumn("level", coalesce(*levels))


def _add_core_words(parsed: DataFrame) -> DataFrame:
    """Add each title's ``qualifiers`` and its ``core``, the words of its non-qualifier parts."""
    qualifiers_by_title = (
        _find_qualifiers(parsed)
        .groupBy("title_key")
        .agg(collect_set("part").alias("aside"))
    )

    def is_qualifier(part: Column) -> Column:
        return isnotnull("aside") & array_contains("aside", _hash_words(part))

    core_words = array_distinct(
        flatten(F.filter("parts.words", lambda part: ~is_qualifier(part)))
    )
    # Fall back to all words when the core would be empty, as for the title "Trainee".
    core = get(F.filter(array(core_words, "all"), lambda words: size(words) > 0), 0)
    qualifiers = transform(
        F.filter("parts.words", is_qualifier), lambda part: array_join(part, " ")
    )
    joined_df = parsed.join(qualifiers_by_title, "title_key", "left")
    return joined_df.select(
        "title", "jobs", "level", core.alias("core"), qualifiers.alias("qualifiers")
    )


def _find_qualifiers(parsed: DataFrame) -> DataFrame:
    """Return each ``title_key`` with every ``part`` that describes where or how a job is done.

    Single-part titles supply the vocabulary of role words. A qualifier contains none of them, and
    must either co-occur with several distinct roles, or co-occur with one and follow a separator
    that usually introduces such parts. A part needs at least two role words to count as a role.
    """
    single_part_titles = parsed.where("size(parts) = 1")
    role_words = single_part_titles.selectExpr(
        "explode(parts[0].words) AS word", "1 AS known"
    )
    parts = parsed.where("size(parts) > 1").selectExpr("title_key", "inline(parts)")
    words = parts.withColumn("part", _hash_words("words")).withColumn(
        "word", explode("words")
    )
    main_part = F.max(struct("known", "part")).over(Window.partitionBy("title_key"))
    scored_parts = materialize(
        lookup(words, role_words.distinct(), ["word"])
        .groupBy("title_key", "part", "separator")
        .agg(count("known").alias("known"))
        .withColumn("main", main_part)
        .withColumn("job", expr("if(known = 0 AND main.known > 1, main.part, NULL)"))
    )
    role_count = count_distinct("job").alias("jobs")
    frequent_parts = (
        scored_parts.groupBy("part")
        .agg(role_count)
        .where(f"jobs >= {QUALIFIER_MIN_JOBS}")
    )
    non_role_count = count_distinct(expr("if(known = 0, part, NULL)")).alias("strange")
    separator_stats = scored_parts.groupBy("separator").agg(
        role_count, non_role_count, count_distinct("part").alias("parts")
    )
    qualifier_separators = separator_stats.where(
        f"least(jobs, strange) >= {QUALIFIER_MIN_JOBS} AND strange >= {QUALIFIER_MIN_SHARE} * parts"
    )
    matched_by_part = lookup(
        scored_parts.where("main.known > 0"), frequent_parts, ["part"], "left_semi"
    )
    matched_by_separator = lookup(
        scored_parts.where("job IS NOT NULL"),
        qualifier_separators,
        ["separator"],
        "left_semi",
    )
    return matched_by_part.union(matched_by_separator).select("title_key", "part")


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _find_typo_corrections(vocabulary: DataFrame) -> DataFrame:
    """Map each rare ``word`` that is one edit from a common word to its correction, ``meant``.

    Uses symmetric delete matching: two words match if they are equal after deleting at most one
    letter from each. Keeping only the most frequent word per variant avoids pairwise comparison.
    """
    words = vocabulary.where(col("word").rlike(_LETTERS_ONLY_PATTERN)).withColumn(
        "size", length("word")
    )
    # Skip generating variants at word lengths where no pair can reach the frequency ratio.
    adjacent_lengths = words.selectExpr(
        "explode(sequence(size - 1, size + 1)) AS size", "uses"
    )
    skew_by_length = adjacent_lengths.groupBy("size").agg(
        expr(f"max(uses) >= {TYPO_FREQUENCY_RATIO} * min(uses) AS uneven")
    )
    sorted_letters_sql = (
        f"if(size < {SHORT_WORD_LENGTH}, sort_array(split(word, '')), NULL)"
    )
    variant_sql = (
        f"xxhash64(left(word, at) || substr(word, at + 2), {sorted_letters_sql})"
    )
    variants = lookup(
        words, skew_by_length.where("uneven"), ["size"], "left_semi"
    ).selectExpr(
        "word",
        "uses",
        f"explode(transform(sequence(0, size), at -> {variant_sql})) AS form",
    )
    top_word_by_variant = variants.groupBy("form").agg(
        F.max(struct("uses", "word")).alias("best")
    )
    return (
        lookup(variants, top_word_by_variant, ["form"], "inner")
        .where(f"best.uses >= {TYPO_FREQUENCY_RATIO} * uses")
        .groupBy("word")
        .agg(expr("max(best).word AS meant"))
    )


def job_title_families(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each current job with its title's level, family and qualifiers (null if untitled)."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    jobs = warehouse.current(JOB, "title").withColumn("title", present("title"))
    title_counts = (
        jobs.where("title IS NOT NULL").groupBy("title").agg(count("*").alias("jobs"))
    )
    classified_jobs = lookup(jobs, assign_title_families(title_counts), ["title"])
    return classified_jobs.select(*MERGE_KEY, "title", "level", "family", "qualifiers")
