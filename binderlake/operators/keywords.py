"""Match card text against the keyword terms that score power points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    startswith,
    substring,
)

from binderlake.functions.cards import find_matching_terms
from binderlake.functions.text import fill_default
from binderlake.operators.joins import lookup_join
from binderlake.sources.literals import literal_table
from binderlake.sources.tables import Tables

# The game's keyword abilities. Each earns a card one power point.
ABILITIES = (
    "Adapt",
    "Affinity",
    "Alliance",
    "Annihilator",
    "Ascend",
    "Assist",
    "Aura swap",
    "Banding",
    "Battle cry",
    "Bestow",
    "Bloodthirst",
    "Boast",
    "Bushido",
    "Buyback",
    "Cascade",
    "Champion",
    "Changeling",
    "Cipher",
    "Conspire",
    "Convoke",
    "Crew",
    "Cycling",
    "Dash",
    "Deathtouch",
    "Defender",
    "Delve",
    "Dethrone",
    "Devour",
    "Double strike",
    "Dredge",
    "Echo",
    "Enchant",
    "Enlist",
    "Entwine",
    "Epic",
    "Equip",
    "Escalate",
    "Escape",
    "Exhume",
    "Exploit",
    "Extort",
    "Fading",
    "Fear",
    "First strike",
    "Flash",
    "Flashback",
    "Flying",
    "Forecast",
    "Fortify",
    "Goad",
    "Graft",
    "Gravestorm",
    "Haunt",
    "Haste",
    "Hexproof",
    "Hidden agenda",
    "Horsemanship",
    "Indestructible",
    "Infect",
    "Intimidate",
    "Investigate",
    "Jump-start",
    "Kicker",
    "Landwalk",
    "Lifelink",
    "Living weapon",
    "Madness",
    "Manifest",
    "Menace",
    "Mentor",
    "Miracle",
    "Modular",
    "Morph",
    "Mutate",
    "Myriad",
    "Ninjutsu",
    "Offering",
    "Outlast",
    "Overload",
    "Persist",
    "Phasing",
    "Poisonous",
    "Proliferate",
    "Protection",
    "Prowess",
    "Prowl",
    "Rampage",
    "Reach",
    "Rebound",
    "Recover",
    "Reinforce",
    "Renown",
    "Replicate",
    "Riot",
    "Ripple",
    "Sacrifice",
    "Scry",
    "Shadow",
    "Shroud",
    "Skulk",
    "Soulbond",
    "Split second",
    "Storm",
    "Sunburst",
    "Surge",
    "Surveil",
    "Suspend",
    "Swampwalk",
    "Tempting offer",
    "Totem armor",
    "Toxic",
    "Trample",
    "Transmute",
    "Tribal",
    "Undying",
    "Unearth",
    "Vanishing",
    "Vigilance",
    "Ward",
)
# Phrases that indicate strong effects. Each earns one point, like an ability.
PHRASES = ("destroy target", "draw", "search your library", "add")

DEFAULT_TERMS = ABILITIES + PHRASES

# Maximum number of terms to inline in a query plan.
MAX_TERMS = 4_000
# Larger vocabularies are joined to the card text on a prefix of this length.
_PREFIX_LENGTH = 6


def get_keyword_terms(tables: Tables) -> DataFrame:
    """Return the ``term`` column of ``keyword_terms``, falling back to :data:`DEFAULT_TERMS` if the table is missing."""
    if "keyword_terms" in tables:
        return tables["keyword_terms"].select("term")
    return literal_table(
        tables["card"].sparkSession,
        [{"term": term} for term in DEFAULT_TERMS],
        "term string",
    )


def match_card_terms(tables: Tables, max_terms: int = MAX_TERMS) -> DataFrame:
    """Return ``card`` with the ``terms`` found in each card's text and their count as ``keyword_points``."""
    card = tables["card"]
    vocabulary = get_keyword_terms(tables)
    terms = _collect_terms_within_limit(vocabulary, max_terms)
    if terms is None:
        with_terms = card.join(_match_by_join(card, vocabulary), "card_id", "left")
        with_terms = with_terms.withColumn("terms", fill_default("terms", []))
    else:
        with_terms = card.withColumn("terms", find_matching_terms("text", terms))
    return with_terms.withColumn("keyword_points", size("terms"))


def explode_terms_with_total(terms_col: str) -> Column:
    """Explode an array column into one row per element, plus one row with a null ``term``.

    Grouping by ``term`` then yields the total over all cards in the same pass, as the null group.
    """
    return explode(array_append(terms_col, lit(None).cast("string"))).alias("term")


def _collect_terms_within_limit(vocabulary: DataFrame, limit: int) -> list[str] | None:
    rows = vocabulary.take(limit + 1)
    return sorted(term for (term,) in rows) if len(rows) <= limit else None


def _match_by_join(card: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``card_id, terms`` for matching cards by joining the substring at each offset to terms on their prefix."""
    search_terms = vocabulary.withColumn("needle", lower("term"))
    search_terms = search_terms.withColumn(
        "start", substring("needle", 1, _PREFIX_LENGTH)
    )
    max_term_length, prefix_lengths = search_terms.agg(
        F.max(F.length("needle")), collect_set(F.length("start"))
    ).first()
    substrings = regexp_extract_all(
        lower("text"), lit(f"(?s)(?=(.{{0,{max_term_length}}}))")
    )
    prefixes = array(*(substring("stretch", 1, length) for length in prefix_lengths))
    candidates = card.select(
        "card_id", explode(substrings).alias("stretch")
    ).withColumn("start", explode(prefixes))
    return (
        lookup_join(candidates, search_terms, ["start"], spread_by=["card_id"])
        .filter(startswith("stretch", "needle"))
        .groupBy("card_id")
        .agg(sort_array(collect_set("term")).alias("terms"))
    )
