"""Validated settings for train/test splitting and model training."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from typing import Any, Self

from staysift.errors import InvalidSettingsError


class _Settings:
    @classmethod
    def of(cls, config: Mapping[str, Any]) -> Self:
        """Build settings from a mapping's known keys, using defaults for missing or null values."""
        overrides = {field.name: config.get(field.name) for field in fields(cls)}
        return cls(
            **{name: value for name, value in overrides.items() if value is not None}
        )


@dataclass(frozen=True)
class SplitSettings(_Settings):
    """Holdout fraction and random seed for the train/test split."""

    test_size: float = 0.2
    random_state: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.test_size < 1:
            raise InvalidSettingsError(
                f"test_size must lie between 0 and 1, not {self.test_size}"
            )


@dataclass(frozen=True)
class TrainSettings(_Settings):
    """Hyperparameters: n-gram range, maximum vocabulary size and maximum solver iterations."""

    ngram_min: int = 1
    ngram_max: int = 2
    max_features: int = 20_000
    max_iter: int = 1_000

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if value < 1:
                raise InvalidSettingsError(f"{name} must be positive, not {value}")
        if self.ngram_min > self.ngram_max:
            raise InvalidSettingsError(
                f"ngram_min {self.ngram_min} exceeds ngram_max {self.ngram_max}"
            )
