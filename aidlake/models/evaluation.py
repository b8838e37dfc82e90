"""Time-based holdout evaluation: train on earlier years and evaluate on later ones."""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame

from aidlake.filesystem import FileSystem

FIRST_HELD_OUT_YEAR = 2024


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions with model and baseline holdout scores, which are None if not computable."""

    predictions: DataFrame
    metric: str
    score: float | None = None
    baseline: float | None = None

    def reported(self, output_dir: str) -> DataFrame:
        """Write both scores to ``output_dir/scores.json`` and stderr, and return the predictions."""
        scores = json.dumps(
            {"metric": self.metric, "score": self.score, "baseline": self.baseline}
        )
        filesystem = FileSystem(self.predictions.sparkSession, output_dir)
        filesystem.write_text(f"{output_dir}/scores.json", scores)
        print(f"held-out scores, kept in {output_dir}: {scores}", file=sys.stderr)
        return self.predictions
