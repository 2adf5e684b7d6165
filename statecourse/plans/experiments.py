"""Plans stratified by experiment: genotype balance, comparison with controls and replication of effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statecourse.jobs.phenotype_screen import PhenotypeScreen
from statecourse.operators import design, replication
from statecourse.operators.rows import where_not_null
from statecourse.operators.sleep import fish_sleep_shares
from statecourse.plans.inputs import (
    DEDUPLICATED_SAMPLES_SQL,
    SCORED_SAMPLES_SQL,
    read_observations,
)
from statecourse.protocol import PHASES
from statecourse.sources.scratch import new_scratch_path


def design_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot fish counts by genotype and run a chi-square test of each experiment against all the others."""
    fish_counts = design.count_fish_per_experiment(read_observations(spark, data_dir))
    return design.with_balance_test(fish_counts, ["n_wt", "n_het", "n_mut"])


DESIGN_BALANCE_CHECK_SQL = """
    WITH fish AS (
        SELECT experiment, first(genotype ORDER BY row_id) FILTER (genotype IS NOT NULL) AS genotype
        FROM observations WHERE experiment IS NOT NULL AND unique_track_id IS NOT NULL
        GROUP BY experiment, unique_track_id
    ), wide AS (
        SELECT experiment, count(*) FILTER (genotype = 'WT') AS n_wt, count(*) FILTER (genotype = 'HET') AS n_het,
            count(*) FILTER (genotype = 'MUT') AS n_mut, count(*) - n_wt - n_het - n_mut AS n_other
        FROM fish GROUP BY experiment
    ), cells AS (
        SELECT experiment, own, genotype, sum(n) AS n
        FROM (
            SELECT a.experiment, a.experiment = b.experiment AS own,
                unnest([1, 2, 3]) AS genotype, unnest([b.n_wt, b.n_het, b.n_mut]) AS n
            FROM wide a, wide b
        ) GROUP BY ALL
    ), tests AS (
        SELECT experiment,
            if(count(*) = 6 AND min(expected) > 0, sum((n - expected) ** 2 / expected), NULL) AS chi_square
        FROM (
            SELECT *, coalesce(sum(n) OVER (PARTITION BY experiment, own)
                * sum(n) OVER (PARTITION BY experiment, genotype)
                / nullif(sum(n) OVER (PARTITION BY experiment), 0), 0) AS expected
            FROM cells
        ) GROUP BY experiment
    )
    SELECT *, if(chi_square IS NULL, NULL, greatest(exp(-chi_square / 2), 1e-9)) AS p_value
    FROM wide JOIN tests USING (experiment)
"""


def genotype_effect_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each genotype's effect on sleep across experiments with a random-effects meta-analysis."""
    samples = where_not_null(
        read_observations(spark, data_dir), "experiment", "genotype"
    ).filter(col("daytime").isin(*PHASES))
    shares = fish_sleep_shares(samples, ["experiment", "genotype", "daytime"])
    effects = replication.effects_against_control(
        shares, "share", ["experiment", "daytime"]
    )
    return replication.pool_effects(effects, ["genotype", "daytime"])


GENOTYPE_EFFECT_REPLICATION_SQL = f"""
    WITH cohorts AS (
        SELECT experiment, genotype, daytime, avg(share) AS mean, var_samp(share) / count(*) AS noise
        FROM (
            SELECT experiment, genotype, daytime, unique_track_id, avg(asleep) AS share
            FROM {SCORED_SAMPLES_SQL} WHERE daytime IN ('day', 'night') GROUP BY ALL
        ) GROUP BY ALL HAVING count(*) >= 2
    ), effects AS (
        SELECT a.genotype, daytime, a.mean - b.mean AS effect, a.noise + b.noise AS variance, 1 / variance AS w
        FROM cohorts a JOIN cohorts b USING (experiment, daytime)
        WHERE a.genotype != 'WT' AND b.genotype = 'WT' AND a.noise + b.noise >= 1e-12
    ), centres AS (
        SELECT genotype, daytime, sum(w * effect) / sum(w) AS centre FROM effects GROUP BY ALL
    ), spreads AS (
        SELECT genotype, daytime, count(*) AS n_experiments,
            if(n_experiments > 1, sum(w * (effect - centre) ** 2), 0) AS cochran_q,
            if(n_experiments > 1, greatest((cochran_q - n_experiments + 1) / (sum(w) - sum(w * w) / sum(w)), 0), 0)
                AS tau2
        FROM effects JOIN centres USING (genotype, daytime) GROUP BY genotype, daytime
    )
    SELECT genotype, daytime, n_experiments, cochran_q, tau2,
        sum(effect / (variance + tau2)) / sum(1 / (variance + tau2)) AS pooled_diff,
        sum(1 / (variance + tau2)) ** -0.5 AS pooled_se
    FROM effects JOIN spreads USING (genotype, daytime) GROUP BY ALL
"""


def phenotype_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fish's sleep and activity against its experiment's wild-type controls and aggregate by genotype."""
    return PhenotypeScreen(spark, new_scratch_path(spark, "phenotypes")).run(
        read_observations(spark, data_dir)
    )


PHENOTYPE_SCREEN_SQL = f"""
    WITH steps AS (
        SELECT *, coalesce(state = 'sleep' AND lag(state) OVER fish = 'wake'
            AND sample_time <= lag(sample_time) OVER fish + INTERVAL 6 SECOND, false) AS onset
        FROM {DEDUPLICATED_SAMPLES_SQL}
        WHERE experiment IS NOT NULL AND genotype IS NOT NULL
            AND daytime IN ('day', 'night') AND state IN ('sleep', 'wake')
        WINDOW fish AS (PARTITION BY unique_track_id ORDER BY sample_time)
    ), measures AS (
        SELECT experiment, genotype, daytime, unnest(['sleep_share', 'onset_rate', 'waking_activity']) AS measure,
            unnest([avg((state = 'sleep')::INT), avg(onset::INT),
                avg(dist_6s) FILTER (state = 'wake' AND dist_6s >= 0)]) AS value
        FROM steps GROUP BY experiment, genotype, unique_track_id, daytime
    ), controls AS (FROM measures WHERE genotype = 'WT')
    SELECT genotype, daytime, measure, count(*) AS n_fish,
        avg((value - mean) / scale) AS mean_score, stddev_samp((value - mean) / scale) AS sd
    FROM measures
    JOIN (SELECT experiment, daytime, measure, avg(value) AS mean FROM controls GROUP BY ALL)
        USING (experiment, daytime, measure)
    JOIN (SELECT daytime, measure, stddev_samp(value) AS scale FROM controls GROUP BY ALL) USING (daytime, measure)
    WHERE genotype != 'WT' AND value - mean IS NOT NULL AND scale >= 1e-9 GROUP BY ALL
"""
