"""Scoring with an external predictor: any model that maps a batch of feature rows to scores.

The predictor is built once per Python worker by ``make_predictor`` and then
applied to Arrow batches of the 15 model features (``predict_batch_udf``),
so setup cost is paid once and rows are never handled one at a time.  A row
whose prediction fails, or whose features are incomplete, gets a null score,
which routes it to the error output.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.schema import MODEL_FEATURES

Predictor = Callable[[np.ndarray], np.ndarray]


def _guarded(make_predictor: Callable[[], Predictor]) -> Callable[[], Predictor]:
    def factory() -> Predictor:
        predict = make_predictor()

        def run(inputs: np.ndarray) -> np.ndarray:
            try:
                out = np.asarray(predict(inputs), dtype="float64").reshape(-1)
                if out.shape[0] != inputs.shape[0]:
                    raise ValueError("predictor returned a different number of scores")
                return out
            except Exception:
                # A failed batch is retried row by row, so one bad row cannot fail its neighbours.
                scores = np.full(inputs.shape[0], np.nan)
                for i in range(inputs.shape[0]):
                    try:
                        scores[i] = float(np.asarray(predict(inputs[i : i + 1]), dtype="float64").reshape(-1)[0])
                    except Exception:
                        scores[i] = np.nan
                return scores

        return run

    return factory


def score_with_predictor(
    df: DataFrame,
    make_predictor: Callable[[], Predictor],
    *,
    features: list[str] = MODEL_FEATURES,
    batch_size: int = 4096,
    output: str = "score",
) -> DataFrame:
    """Add ``output``: the predictor's score for every row with complete features, else null.

    ``make_predictor()`` is called once per worker and returns a function
    from an ``(n, len(features))`` float array to ``n`` scores.  A failed
    prediction yields a null score.
    """
    udf = predict_batch_udf(
        _guarded(make_predictor),
        return_type=T.DoubleType(),
        batch_size=batch_size,
        input_tensor_shapes=[[len(features)]],
    )
    values = [F.col(c).cast("double") for c in features]
    complete = F.forall(F.array(*values), lambda x: x.isNotNull() & ~F.isnan(x))
    # Missing inputs reach the predictor as NaN; their score is discarded below.
    vector = F.array(*[F.coalesce(v, F.lit(float("nan"))) for v in values])
    raw = F.when(complete, udf(vector))
    return df.withColumn(output, F.when(~F.isnan(raw), raw))
