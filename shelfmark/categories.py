"""Static product categories, embedded as literals so that lookups need no join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullifzero,
)

from shelfmark.functions.columns import typed_literal

N_CATEGORIES = 27

# Product type codes and their names, in score vector order. Names are not unique.
_CATEGORY_NAMES_BY_CODE = {
    10: "Livre",
    1140: "Figurine et produits dérivés",
    1160: "Carte à collectionner",
    1180: "Univers fantastiques",
    1280: "Jouet pour enfant",
    1281: "Jeu de société",
    1300: "Miniature de collection",
    1301: "Loisir",
    1302: "Activité d'extérieur",
    1320: "Accessoire bébé",
    1560: "Meuble d'intérieur",
    1920: "Litterie, rideaux",
    1940: "Epicerie",
    2060: "Décoration d'intérieur",
    2220: "Accessoire animaux de compagnie",
    2280: "Magazine et BD",
    2403: "Livres anciens",
    2462: "Jeu vidéo - Pack",
    2522: "Fourniture de bureau",
    2582: "Meubles extérieur",
    2583: "Piscine",
    2585: "Bricolage",
    2705: "Livre",
    2905: "Jeu vidéo - Jeu",
    40: "Jeu vidéo - Jeu",
    50: "Jeu vidéo - Accessoire",
    60: "Jeu vidéo - Console",
}


@dataclass(frozen=True)
class Categories:
    """Category codes and names indexed by ordinal, the category's position in a score vector."""

    codes: tuple[int, ...]
    names: tuple[str, ...]

    def contains(self, code: Column) -> Column:
        """Check whether ``code`` is a known category code; false for null."""
        return coalesce(
            array_contains(typed_literal(self.codes, "array<bigint>"), code), lit(False)
        )

    def ordinal_of(self, code: Column) -> Column:
        """Return the ordinal for a category code, or null if the code is unknown."""
        position = array_position(typed_literal(self.codes, "array<bigint>"), code)
        return (nullifzero(position) - 1).cast("int")

    def code_at(self, ordinal: Column) -> Column:
        """Return the category code at ``ordinal``, or null if it is out of range."""
        return get(typed_literal(self.codes, "array<bigint>"), ordinal)

    def name_at(self, ordinal: Column) -> Column:
        """Return the category name at ``ordinal``, or null if it is out of range."""
        return get(typed_literal(self.names, "array<string>"), ordinal)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per category."""
        ordinal = col("id").cast("int")
        return spark.range(len(self.codes), numPartitions=1).select(
            self.code_at(ordinal).alias("category_id"),
            ordinal.alias("ordinal"),
            self.name_at(ordinal).alias("category_name"),
        )


DEFAULT_CATEGORIES = Categories(
    tuple(_CATEGORY_NAMES_BY_CODE), tuple(_CATEGORY_NAMES_BY_CODE.values())
)
