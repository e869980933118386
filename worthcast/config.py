"""Settings shared by all jobs."""

from collections.abc import Iterable
from dataclasses import dataclass, field

from worthcast.errors import SettingsError

# Invoice number prefix that marks a cancellation.
CANCELLATION_PREFIX = "C"

# Settings that affect the customer tables and the model. Each set is saved with the artifact it was used to build.
FEATURE_SETTINGS = ("cancellation_prefix", "horizon_months", "aov_basis")
FOREST_SETTINGS = ("trees", "max_depth", "max_bins", "min_leaf", "fit_partitions")
MODEL_SETTINGS = (*FEATURE_SETTINGS, "test_share", "seed", *FOREST_SETTINGS)


def _setting_field(default, description: str):
    return field(default=default, metadata={"help": description})


@dataclass(frozen=True)
class Settings:
    """Run configuration. Every field is also a command-line option."""

    output_dir: str | None = _setting_field(
        None, "folder for what a job stores; a new one in the shared folder if unset"
    )
    lines_dir: str | None = _setting_field(
        None, "landed, cleaned or merged lines to read instead of invoice_lines"
    )
    customers_dir: str | None = _setting_field(
        None, "output of training_table, to use instead of building it again"
    )
    model_dir: str | None = _setting_field(
        None, "a saved forest, such as OUTPUT/clv_run, to score with or to examine"
    )
    date_format: str | None = _setting_field(
        None, "Spark pattern of invoice dates that come as text, such as d/M/yyyy H:mm"
    )
    cancellation_prefix: str = _setting_field(
        CANCELLATION_PREFIX, "start of the invoice numbers that mark cancellations"
    )
    horizon_months: int = _setting_field(
        3, "length of the period whose revenue is predicted"
    )
    aov_basis: str = _setting_field(
        "line", "whether average order value is taken per 'line' or per 'order'"
    )
    test_share: float = _setting_field(0.2, "share of customers held out from training")
    seed: int = _setting_field(42, "seed of the holdout, the trees and all resampling")
    trees: int = _setting_field(100, "trees in the forest")
    max_depth: int = _setting_field(10, "depth limit of the forest's trees, at most 30")
    max_bins: int = _setting_field(32, "split candidates per feature")
    min_leaf: int = _setting_field(1, "fewest customers in a leaf of the forest")
    fit_partitions: int | None = _setting_field(
        None,
        "tasks that share the training of trees; if unset, it grows with the number of customers",
    )
    strict_tiers: bool | None = _setting_field(
        None,
        "fail on equal quartiles instead of leaving tiers empty; if unset, only for linear scores",
    )
    poll_seconds: int | None = _setting_field(
        None, "keep a stream running at this interval; if unset, drain it and stop"
    )
    files_per_batch: int | None = _setting_field(
        None, "most files that a stream takes in one micro-batch"
    )

    def __post_init__(self) -> None:
        checks = {
            "cancellation_prefix must not be empty": bool(self.cancellation_prefix),
            "horizon_months must be at least 1": self.horizon_months >= 1,
            "aov_basis must be 'line' or 'order'": self.aov_basis in ("line", "order"),
            "test_share must lie strictly between 0 and 1": 0 < self.test_share < 1,
            "seed must not be negative": self.seed >= 0,
            "trees must be at least 1": self.trees >= 1,
            "max_depth must lie between 1 and 30": 1 <= self.max_depth <= 30,
            "max_bins must be at least 2": self.max_bins >= 2,
            "min_leaf must be at least 1": self.min_leaf >= 1,
            "fit_partitions must be at least 1": self.fit_partitions is None
            or self.fit_partitions >= 1,
            "poll_seconds must be at least 1": self.poll_seconds is None
            or self.poll_seconds >= 1,
            "files_per_batch must be at least 1": self.files_per_batch is None
            or self.files_per_batch >= 1,
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise SettingsError("; ".join(errors))

    def subset(self, names: Iterable[str]) -> dict:
        """Return the named settings as a dict."""
        return {name: getattr(self, name) for name in names}


DEFAULTS = Settings()
