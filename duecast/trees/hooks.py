"""User-defined callbacks that run between training iterations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from statistics import fmean
from typing import NamedTuple

from duecast.trees.settings import Schedule, get_schedule_value

TRAINING, VALIDATION = "training", "validation"


class EvaluationResult(NamedTuple):
    model_name: str
    iteration: int
    dataset: str
    metric: str
    metric_value: float


@dataclass
class TrainingState:
    """Shared state that hooks use to inspect and control all models trained together.

    ``iteration`` and ``history`` number this run's iterations from 1, even when continuing an existing model.
    """

    iteration: int = 0
    history: list[EvaluationResult] = field(default_factory=list)
    changes: dict[str, object] = field(default_factory=dict)
    is_stopped: bool = False
    best_iteration: int | None = None

    def change(self, **settings: object) -> None:
        """Override the given ``TreeSettings`` fields of every model for the rest of training."""
        self.changes |= settings

    def stop(self) -> None:
        """Stop training before the next tree. The remaining hooks of the current phase still run."""
        self.is_stopped = True

    def mean_curve(self, metric: str, dataset: str = VALIDATION) -> dict[int, float]:
        """Return the metric per iteration, averaged over the models that reported it."""
        values_by_iteration = defaultdict(list)
        for result in self.history:
            if (result.dataset, result.metric) == (dataset, metric):
                values_by_iteration[result.iteration].append(result.metric_value)
        return {
            iteration: fmean(values)
            for iteration, values in values_by_iteration.items()
        }


class Hook(NamedTuple):
    """A callback that runs before each iteration if ``before`` is set, and otherwise after its evaluation.

    Hooks run in ascending ``order``; ties run in the order listed.
    """

    action: Callable[[TrainingState], object]
    before: bool = False
    order: int = 0


def run_hooks(hooks: Sequence[Hook], state: TrainingState, before: bool) -> None:
    for hook in sorted(hooks, key=lambda h: h.order):
        if hook.before == before:
            hook.action(state)


def make_schedule_hook(**schedules: Schedule) -> Hook:
    """Create a hook that applies each setting's scheduled value before every iteration."""

    def apply_schedules(state: TrainingState) -> None:
        state.change(
            **{
                name: get_schedule_value(schedule, state.iteration)
                for name, schedule in schedules.items()
            }
        )

    return Hook(apply_schedules, before=True)


def make_early_stopping_hook(
    metric: str, patience: int, higher_better: bool = False, order: int = 0
) -> Hook:
    """Create a hook that stops all models once the mean validation metric has not improved for ``patience`` iterations.

    Ties for the best value resolve to the earliest iteration.
    """

    def check_early_stopping(state: TrainingState) -> None:
        curve = {
            iteration: value
            for iteration, value in state.mean_curve(metric).items()
            if iteration
        }
        state.best_iteration = (max if higher_better else min)(
            curve, key=curve.get, default=None
        )
        if curve and state.iteration - state.best_iteration >= patience:
            state.stop()

    return Hook(check_early_stopping, order=order)
