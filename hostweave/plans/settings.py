"""Settings for all batch jobs, with optional overrides from a TOML file."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from typing import Any

from hostweave.models.architecture import Architecture
from hostweave.models.optimization import TrainingSettings
from hostweave.operators.graph import GraphSettings
from hostweave.operators.splits import SplitSettings
from hostweave.operators.windows import WindowSettings
from hostweave.plans.forecasting import FORECASTER, FORECASTER_TRAINING
from hostweave.plans.preprocessing import PreprocessSettings
from hostweave.schema import LABEL_FREE_FEATURES
from hostweave.sources.flow_files import FileFilter


@dataclass(frozen=True)
class Settings:
    """Top-level configuration, with one section per pipeline component."""

    files: FileFilter = FileFilter()
    preprocess: PreprocessSettings = PreprocessSettings()
    graph: GraphSettings = GraphSettings()
    windows: WindowSettings = WindowSettings()
    model: Architecture = Architecture(input_features=LABEL_FREE_FEATURES)
    split: SplitSettings = SplitSettings()
    training: TrainingSettings = TrainingSettings()
    forecaster: Architecture = FORECASTER
    forecaster_training: TrainingSettings = FORECASTER_TRAINING

    def adjusted(self, sections: Mapping[str, Mapping[str, Any]]) -> "Settings":
        """Return a copy with the given overrides applied. Unknown sections or keys raise ``ValueError``."""
        _reject_unknown(sections, self, "section")
        updated_sections = {}
        for name, overrides in sections.items():
            _reject_unknown(overrides, getattr(self, name), f"{name} setting")
            values = {
                key: tuple(value) if isinstance(value, list) else value
                for key, value in overrides.items()
            }
            updated_sections[name] = replace(getattr(self, name), **values)
        return replace(self, **updated_sections)

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        return cls().adjusted(tomllib.loads(text))


def _reject_unknown(overrides: Mapping[str, Any], target: Any, key_kind: str) -> None:
    valid_names = [field.name for field in fields(target)]
    for name in overrides:
        if name not in valid_names:
            raise ValueError(f"Unknown {key_kind} {name!r}; choose from {valid_names}")
