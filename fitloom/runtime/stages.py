"""Base classes for ``pyspark.ml`` stages that can be copied, tuned, saved and loaded without boilerplate.

Declare each parameter as a ``StageParam``, pass values as keyword arguments, and read them from ``self.settings``::

    class Clip(Step):
        name = StageParam("column to clip")
        upper = StageParam("upper bound", 1.0)

        def _transform(self, df):
            return df.withColumn(self.settings.name, F.least(self.settings.name, F.lit(self.settings.upper)))

A ``Learner`` stores its learned parameters in the settings of its ``Fitted`` as JSON-serialisable values.
NumPy arrays are also supported, but are restored as lists when the stage is loaded.
"""

import json
import time
from types import SimpleNamespace

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, MLWritable, MLWriter

from fitloom.runtime.storage import write_bytes

_REQUIRED = object()


class StageParam(Param):
    """A ``Param`` named after the class attribute it is assigned to. It is required unless it has a default."""

    def __init__(self, doc: str, default=_REQUIRED):
        super().__init__(Params._dummy(), "", doc)
        self.defaults = [] if default is _REQUIRED else [default]

    def __set_name__(self, owner, name):
        self.name = name


class _StageParamsWriter(MLWriter):
    """Writer that saves a stage as a single MLlib-compatible metadata file without starting a Spark job."""

    def __init__(self, stage: "Configurable"):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage_class = type(self._stage)
        metadata = {
            "class": f"{stage_class.__module__}.{stage_class.__name__}",
            "timestamp": round(time.time() * 1000),
            "sparkVersion": self.sparkSession.version,
            "uid": self._stage.uid,
            "paramMap": vars(self._stage.settings),
            "defaultParamMap": {},
        }
        metadata_json = json.dumps(metadata, default=lambda array: array.tolist())
        write_bytes(
            self.sparkSession,
            f"{path}/metadata/part-00000.json",
            metadata_json.encode(),
        )


class Configurable(Params, DefaultParamsReadable, MLWritable):
    """Mixin adding a keyword constructor and persistence to stages whose params are all ``StageParam`` attributes."""

    def __init__(self, **settings):
        super().__init__()
        self._setDefault(
            **{param.name: value for param in self.params for value in param.defaults}
        )
        self._set(**settings)

    @property
    def settings(self) -> SimpleNamespace:
        """The current parameter values, as plain attributes that can be used in Spark tasks."""
        return SimpleNamespace(
            **{param.name: value for param, value in self.extractParamMap().items()}
        )

    def write(self) -> MLWriter:
        return _StageParamsWriter(self)

    def changed(self, **settings):
        """Return a copy with the given settings overridden."""
        return self.copy(
            {self.getParam(name): value for name, value in settings.items()}
        )


class Step(Configurable, Transformer):
    """Base class for stages that need no fitting. Subclasses implement ``_transform``."""


class Fitted(Configurable, Model):
    """Base class for models fitted by a ``Learner``. Subclasses implement ``_transform``."""


class Learner(Configurable, Estimator):
    """Base class for estimators. Subclasses implement ``_fit`` and return ``self._fitted(...)``."""

    def _fitted(self, kind: type[Fitted], **learned_params):
        """Build a model of class ``kind`` from the learned parameters and those it shares with this estimator."""
        shared_params = {
            name: value
            for name, value in vars(self.settings).items()
            if hasattr(kind, name)
        }
        return kind(**{**shared_params, **learned_params})
