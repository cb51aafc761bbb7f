"""Weight-of-evidence (WoE) jobs: encode a labelled table and build a WoE scorecard."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskspark.functions.numbers import quoted
from riskspark.operators.classifiers import (
    LOGISTIC,
    Classifier,
    ClassifierModel,
    FitLimits,
)
from riskspark.operators.cleaning import MedianImputer, MedianImputerModel
from riskspark.operators.decisions import DECISION, with_decision
from riskspark.operators.frames import checkpoint_to_shared_dir
from riskspark.operators.stages import FittedStage
from riskspark.operators.woe import WoeEncoder, WoeModel
from riskspark.sources.outputs import save_model, write_table


def encode_table(
    df: DataFrame,
    label_col: str,
    output_dir: str,
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """WoE-encode categorical columns and move them to the end of the schema.

    `columns` defaults to all string columns not in `exclude`. Saves the `encoder` for reuse, writes
    `information_values`, and writes and returns the `encoded` table.
    """
    encoder = WoeEncoder(label_col, columns, exclude).fit(df)
    save_model(encoder, output_dir, "encoder")
    write_table(encoder.information_values(), output_dir, "information_values")
    passthrough_cols = [name for name in df.columns if name not in encoder.columns]
    encoded = encoder.transform(df).select(
        *map(quoted, passthrough_cols + encoder.columns)
    )
    return write_table(encoded, output_dir, "encoded")


@dataclass(eq=False)
class WoeScorecard(FittedStage):
    """Adds `risk_probability` to applications after median imputation and WoE encoding."""

    imputer: MedianImputerModel
    encoder: WoeModel
    classifier: ClassifierModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.classifier.transform(
            self.encoder.transform(self.imputer.transform(dataset))
        )


def score_with_woe(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str], output_dir: str
) -> DataFrame:
    """Fit a logistic regression on all labelled applicants in `train_df` and score `scoring_df`.

    String `features` are WoE-encoded, and missing numeric values are imputed with medians.
    Saves all three stages together as `scorecard`, and writes the `decisions` table.
    """
    train_df = train_df.select("customer_id", "defaulted", *map(quoted, features))
    encoder = WoeEncoder("defaulted", exclude=["customer_id"]).fit(train_df)
    labelled = checkpoint_to_shared_dir(
        encoder.transform(train_df.filter("defaulted IN (0, 1)"))
    )
    numeric_cols = [name for name in features if name not in encoder.columns]
    imputer = MedianImputer(numeric_cols).fit(labelled)
    estimator = Classifier(
        LOGISTIC, features, "defaulted", limits=FitLimits(max_rows=sys.maxsize)
    )
    classifier = estimator.fit(imputer.transform(labelled))
    scorecard = WoeScorecard(imputer, encoder, classifier)
    save_model(scorecard, output_dir, "scorecard")
    scored = with_decision(scorecard.transform(scoring_df)).select(
        "application_id", *DECISION
    )
    return write_table(scored, output_dir, "decisions")
