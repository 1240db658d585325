import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from hostweave.operators.imputation import impute_by_label
from tests.building import frame


def make_edge_case_measures(num_rows: int = 240) -> pd.DataFrame:
    """Generate synthetic measures with outliers in both tails, many ties, and sparse or all-null columns."""
    rng = np.random.default_rng(3)
    measures = {
        "two_tails": rng.standard_cauchy(num_rows),
        "low_tail": -rng.pareto(0.4, num_rows),
        "within_one_range": 1000 + rng.standard_cauchy(num_rows) * 1e-6,
        "constant_but_for_both_sides": rng.choice(
            [-1.0, 0.0, 1.0], num_rows, p=[0.2, 0.6, 0.2]
        ),
        "rare_flag": (np.arange(num_rows) == 7) * 1.0,
        "outlier_next_to_a_quartile": [0.0] * 6 + [50.0, 60.0],
        **{f"only_{count}": rng.standard_cauchy(count) ** 3 for count in range(12)},
    }
    return pd.DataFrame(
        {name: pd.Series(values, dtype=float) for name, values in measures.items()}
    )


def with_scan_counter(spark, pdf: pd.DataFrame) -> tuple[DataFrame, object]:
    """Return the data as a Spark DataFrame, along with a function that reports how many times it was scanned."""
    schema = ", ".join(
        f"{name} {'string' if name == 'label' else 'double'}" for name in pdf
    )
    rows = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return frame(spark, rows, schema).coalesce(2).mapInArrow(
        count_rows, schema
    ), lambda: rows_read.value / len(rows)


def test_fallback_medians_add_one_scan_to_per_label_imputation(spark):
    rng = np.random.default_rng(4)
    values = make_edge_case_measures()
    labels = pd.Series(
        rng.choice(
            np.array(["BENIGN", "BENIGN", "BENIGN", "Bot", "DDoS", None]), len(values)
        )
    )
    values = values.mask(rng.random(values.shape) < 0.3)
    values.loc[labels == "Bot", "two_tails"] = np.nan
    flows, get_scan_count = with_scan_counter(spark, values.assign(label=labels))
    medians = impute_by_label(flows, values.isna().sum().to_dict()).imputer.medians
    assert get_scan_count() == 3
    expected = values.fillna(values.groupby(labels).transform("median")).median()
    np.testing.assert_allclose(
        pd.Series(medians, dtype=float)[expected.index], expected, rtol=1e-12
    )
