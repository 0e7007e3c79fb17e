"""Feature engineering as fit / transform stages of an MLlib pipeline.

The stages turn clean transactions into model features and can be combined with
any MLlib stage, a classifier included, in one ``Pipeline`` that is fitted,
saved and loaded as a whole:

- :class:`CustomerRollup`: transactions to one row per customer; fitting fixes
  the instant that recency counts from.
- :class:`RiskSegments`: adds the customer's segment and whether it is the
  high-risk one.
- :class:`WoeEncoder`: replaces categories by their Weight of Evidence.
- :class:`FeatureScaler`: replaces numbers by z-scores.
- :class:`MissingValues`: replaces missing numbers by the mean.

Fitting a whole pipeline at once rolls the feed up for every stage. For a large
feed, fit :class:`CustomerRollup`, write its result, and fit the others on that.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions import times
from scorewright.operators import encoding, features, segments
from scorewright.sources.schemas import CATEGORICAL_FEATURES, PASSTHROUGH_FEATURES, SCALED_FEATURES, WOE_VALUES
from scorewright.sources.state import Center
from scorewright.workspace import run_dir, write_and_read


class _Given(Params):
    def _set_given(self, **values: object) -> None:
        """Set the parameters that have a value, and leave the others at their defaults."""
        self._set(**{name: value for name, value in values.items() if value is not None})


class _Saved(DefaultParamsReadable, DefaultParamsWritable):
    """A stage whose whole state is in its parameters."""


class _Keys(_Given):
    keys = Param(Params._dummy(), "keys", "columns that name a customer", typeConverter=TypeConverters.toListString)
    order = Param(Params._dummy(), "order", "column that orders a customer's rows", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(keys=["customer_id"], order="row_seq")


class CustomerRollup(Estimator, _Keys, _Saved):
    """Turns clean transactions into one unscaled row of features per customer."""

    def __init__(self, keys: list[str] | None = None, order: str | None = None):
        super().__init__()
        self._set_given(keys=keys, order=order)

    def _fit(self, dataset: DataFrame) -> CustomerRollupModel:
        latest = dataset.agg(F.max(F.unix_micros("transaction_start_time"))).first()[0]
        if latest is None:
            raise ValueError("there is no transaction to count recency from")
        return self._copyValues(CustomerRollupModel(latest + times.MICROS_PER_DAY))


class CustomerRollupModel(Model, _Keys, _Saved):
    snapshot = Param(
        Params._dummy(), "snapshot", "microseconds since 1970 that recency counts from", typeConverter=TypeConverters.toInt
    )

    def __init__(self, snapshot: int | None = None):
        super().__init__()
        self._set_given(snapshot=snapshot)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keys, order = self.getOrDefault(self.keys), self.getOrDefault(self.order)
        rollup = features.feature_rollup(dataset, keys, order)
        return features.engineered_rows(rollup, F.lit(self.getOrDefault(self.snapshot)), keys, order)


class RiskSegments(Estimator, _Keys, _Saved):
    """Splits customers into segments by recency, frequency and monetary value."""

    k = Param(Params._dummy(), "k", "number of segments", typeConverter=TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the first centres", typeConverter=TypeConverters.toInt)

    def __init__(self, k: int | None = None, seed: int | None = None, keys: list[str] | None = None):
        super().__init__()
        self._setDefault(k=3, seed=42)
        self._set_given(k=k, seed=seed, keys=keys)

    def _fit(self, dataset: DataFrame) -> RiskSegmentsModel:
        folder = run_dir(dataset.sparkSession, "risk_segments")
        key = self.getOrDefault(self.keys)[0]
        fitted = segments.fit_segments(dataset, key, folder, self.getOrDefault(self.k), self.getOrDefault(self.seed))
        centres = [[c.cluster_id, list(c.coords), c.is_high_risk] for c in fitted.centers]
        return RiskSegmentsModel(fitted.scales, centres)


class RiskSegmentsModel(Model, _Given, _Saved):
    scales = Param(Params._dummy(), "scales", "mean and deviation of recency, frequency and monetary value")
    centres = Param(Params._dummy(), "centres", "number, scaled centre and high-risk flag of every segment")

    def __init__(self, scales: dict | None = None, centres: list | None = None):
        super().__init__()
        self._set_given(scales=scales, centres=centres)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centres = [Center(number, tuple(at), flag) for number, at, flag in self.getOrDefault(self.centres)]
        cluster, flag = segments.segment_columns(self.getOrDefault(self.scales), centres)
        return dataset.withColumns({"cluster_id": cluster, "is_high_risk": flag})


class _Columns(_Given):
    columns = Param(Params._dummy(), "columns", "columns to replace", typeConverter=TypeConverters.toListString)


class WoeEncoder(Estimator, _Columns, _Saved):
    """Replaces categories by their Weight of Evidence for a label of 0 and 1."""

    label = Param(Params._dummy(), "label", "column with the label", typeConverter=TypeConverters.toString)

    def __init__(self, columns: list[str] | None = None, label: str | None = None):
        super().__init__()
        self._setDefault(columns=CATEGORICAL_FEATURES, label="is_high_risk")
        self._set_given(columns=columns, label=label)

    def _fit(self, dataset: DataFrame) -> WoeEncoderModel:
        columns = self.getOrDefault(self.columns)
        woe = encoding.woe_table(dataset, columns, self.getOrDefault(self.label)).select("feature", "category", "woe")
        return WoeEncoderModel(columns, write_and_read(woe, run_dir(dataset.sparkSession, "woe_encoder")))


class WoeEncoderModel(Model, _Columns, MLWritable, MLReadable):
    """Holds the encoding as a table, saved beside the parameters: it may have any number of categories."""

    def __init__(self, columns: list[str] | None = None, woe: DataFrame | None = None):
        super().__init__()
        self._set_given(columns=columns)
        self.woe = woe

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return encoding.woe_encode(dataset, self.woe, self.getOrDefault(self.columns))

    def write(self) -> MLWriter:
        return _WoeWriter(self)

    @classmethod
    def read(cls) -> _WoeReader:
        return _WoeReader(cls)


class _WoeWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.woe.write.parquet(f"{path}/woe_values")


class _WoeReader(DefaultParamsReader):
    def load(self, path: str) -> WoeEncoderModel:
        model = super().load(path)
        model.woe = self.sparkSession.read.schema(WOE_VALUES).parquet(f"{path}/woe_values")
        return model


class FeatureScaler(Estimator, _Columns, _Saved):
    """Replaces numbers by z-scores."""

    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        self._setDefault(columns=SCALED_FEATURES)
        self._set_given(columns=columns)

    def _fit(self, dataset: DataFrame) -> FeatureScalerModel:
        return FeatureScalerModel(segments.fit_scales(dataset, self.getOrDefault(self.columns)))


class FeatureScalerModel(Model, _Given, _Saved):
    scales = Param(Params._dummy(), "scales", "mean and deviation of every column")

    def __init__(self, scales: dict | None = None):
        super().__init__()
        self._set_given(scales=scales)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scales = self.getOrDefault(self.scales)
        return dataset.withColumns({c: segments.zscore(F.col(c), *scale) for c, scale in scales.items()})


class MissingValues(Estimator, _Columns, _Saved):
    """Replaces missing numbers by the column's mean, or by 0 where all are missing."""

    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        self._setDefault(columns=PASSTHROUGH_FEATURES)
        self._set_given(columns=columns)

    def _fit(self, dataset: DataFrame) -> MissingValuesModel:
        scales = segments.fit_scales(dataset, self.getOrDefault(self.columns))
        return MissingValuesModel({c: mean for c, (mean, _) in scales.items()})


class MissingValuesModel(Model, _Given, _Saved):
    means = Param(Params._dummy(), "means", "what replaces missing numbers of every column")

    def __init__(self, means: dict | None = None):
        super().__init__()
        self._set_given(means=means)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = self.getOrDefault(self.means)
        return dataset.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in means.items()})
