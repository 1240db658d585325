"""The default attack taxonomy, used when a job does not specify one."""

from pyspark.sql import DataFrame, SparkSession

from hostweave.sources.tables import TABLE_SCHEMAS

# Each row holds a standard label, its ID, attack category and severity (0 to 5).
STANDARD_TAXONOMY = (
    ("BENIGN", 0, "Normal", 0),
    ("DoS Hulk", 1, "DoS", 3),
    ("PortScan", 2, "Reconnaissance", 2),
    ("DDoS", 3, "DoS", 4),
    ("DoS GoldenEye", 4, "DoS", 3),
    ("FTP-Patator", 5, "Brute Force", 3),
    ("SSH-Patator", 6, "Brute Force", 3),
    ("DoS slowloris", 7, "DoS", 3),
    ("DoS Slowhttptest", 8, "DoS", 3),
    ("Bot", 9, "Botnet", 4),
    ("Web Attack - Brute Force", 10, "Web Attack", 3),
    ("Web Attack - XSS", 11, "Web Attack", 3),
    ("Web Attack - Sql Injection", 12, "Web Attack", 4),
    ("Infiltration", 13, "Infiltration", 4),
    ("Heartbleed", 14, "Vulnerability Exploit", 5),
)


def standard_taxonomy(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(STANDARD_TAXONOMY), TABLE_SCHEMAS["attack_taxonomy"]
    )
