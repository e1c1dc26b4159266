"""A built-in team alias mapping, for result files that do not provide one."""

from pyspark.sql import DataFrame, SparkSession

from formline.sources.tables import SCHEMAS

# Grand Prix teams of 2006-2024: maps each standard name to its raw aliases.
GRAND_PRIX_TEAMS = {
    "Alpine": [
        "Alpine Renault",
        "Lotus Cosworth",
        "Lotus Mercedes",
        "Lotus Renault",
        "Renault",
    ],
    "Aston Martin": [
        "Aston Martin Aramco Mercedes",
        "Aston Martin Mercedes",
        "Force India Ferrari",
        "Force India Mercedes",
        "Racing Point BWT Mercedes",
    ],
    "Haas": ["Haas Ferrari"],
    "McLaren": ["McLaren Honda", "McLaren Mercedes", "McLaren Renault"],
    "Racing Bulls": [
        "AlphaTauri Honda",
        "AlphaTauri Honda RBPT",
        "AlphaTauri RBPT",
        "Scuderia Toro Rosso Honda",
        "Toro Rosso",
        "Toro Rosso Ferrari",
    ],
    "Red Bull": [
        "RB Honda RBPT",
        "RBR Ferrari",
        "RBR Renault",
        "Red Bull Racing Honda",
        "Red Bull Racing Honda RBPT",
        "Red Bull Racing RBPT",
        "Red Bull Racing Renault",
        "Red Bull Racing TAG Heuer",
        "Red Bull Renault",
    ],
    "Sauber": [
        "Alfa Romeo Ferrari",
        "Alfa Romeo Racing Ferrari",
        "Kick Sauber Ferrari",
        "Sauber BMW",
        "Sauber Ferrari",
    ],
    "STR": ["STR Cosworth", "STR Ferrari", "STR Renault"],
    "Williams": [
        "Williams Cosworth",
        "Williams Mercedes",
        "Williams Renault",
        "Williams Toyota",
    ],
}


def grand_prix_aliases(spark: SparkSession) -> DataFrame:
    pairs = [
        (raw, standard)
        for standard, raw_names in GRAND_PRIX_TEAMS.items()
        for raw in raw_names
    ]
    return spark.createDataFrame(pairs, SCHEMAS["team_aliases"])
