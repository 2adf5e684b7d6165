"""Job that computes each genotype's behavioural fingerprint from samples."""

from pyspark.sql import DataFrame, SparkSession

from statecourse.operators import phenotypes
from statecourse.protocol import WILD_TYPE
from statecourse.sources.store import Store


class PhenotypeScreen:
    """Writes per-fish measures and ``scores``, including controls, and aggregates them into ``fingerprints``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.scores = Store(spark, f"{base_dir}/scores")
        self.fingerprints = Store(spark, f"{base_dir}/fingerprints")

    def run(self, samples: DataFrame, control: str = WILD_TYPE) -> DataFrame:
        """Overwrite both tables and return the fingerprints read back from storage."""
        self.scores.replace(
            phenotypes.with_control_scores(
                phenotypes.compute_fish_measures(samples), control
            )
        )
        self.fingerprints.replace(phenotypes.fingerprints(self.scores.read(), control))
        return self.fingerprints.read()
