"""The gradient boosting training loop. Models that share a training set also share Spark jobs."""

from __future__ import annotations

import logging
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from duecast.trees.batches import Batch
from duecast.trees.dataset import (
    VALIDATION_PART,
    PartitionedRows,
    TrainingSet,
    get_boundary_groups,
)
from duecast.trees.growth import Growth, TreeGrower, resolve_bin_thresholds
from duecast.trees.hooks import (
    TRAINING,
    VALIDATION,
    Hook,
    EvaluationResult,
    TrainingState,
    run_hooks,
)
from duecast.trees.journal import IterationJournal
from duecast.trees.model import Model, Tree, nodes_from_json, nodes_to_json
from duecast.trees.objectives import (
    LambdaRank,
    Objective,
    PairwiseRanking,
    RowMetric,
    TableMetric,
)
from duecast.trees.settings import TreeSettings
from duecast.trees.standings import (
    CANDIDATES_SCHEMA,
    TOP_K_SCHEMA,
    LAMBDAS_SCHEMA,
    BlockRanking,
    sum_partial_lambdas,
    select_global_top_k,
)
from duecast.trees.steps import MetricAggregator, ModelState, Step

log = logging.getLogger(__name__)

# Each pass re-evaluates all trees added since the last score checkpoint. At these thresholds, checkpointing is cheaper.
CHECKPOINT_ITERATIONS, CHECKPOINT_TREES = 4, 32


@dataclass(frozen=True)
class Learner:
    """Configuration of a model to fit.

    Attributes:
        validation: Named splits of the training set that are held out for evaluation.
        metrics: Metrics to record at each iteration. Defaults to the objective's loss.
        continues: Base model for a warm start. Its used trees produced the training set's ``start`` scores and are
            retained in the fitted model.
        measure_start: Whether to also record metrics before the first iteration.
    """

    name: str
    objective: Objective
    settings: TreeSettings
    validation: Mapping[str, int] = field(
        default_factory=lambda: {VALIDATION: VALIDATION_PART}
    )
    metrics: Sequence[RowMetric | TableMetric] | None = None
    measure_training: bool = True
    continues: Model | None = None
    measure_start: bool = False


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its learning curves.

    ``last_weights()`` returns (row_id, sample_weight) for the last iteration; it is unavailable if that iteration
    was restored from an earlier run. ``stopped_by`` is the validation set and metric that selected the best
    iteration, if early stopping was enabled.
    """

    model: Model
    history: list[EvaluationResult]
    last_weights: Callable[[], DataFrame] | None
    stopped_by: tuple[str, str] | None


def fit_boosted_models(
    data: TrainingSet,
    learners: Sequence[Learner],
    stop_together: bool = False,
    hooks: Sequence[Hook] = (),
    journal: str | None = None,
) -> list[FitResult]:
    """Fit the learners in lockstep.

    With ``stop_together``, early stopping uses the mean of their validation curves, as in cross-validation.

    ``journal`` is a directory for each iteration's trees, metrics and RNG state. A fit with the same data and learners
    resumes from it and produces the same models as an uninterrupted run. Only ``iterations`` may be increased.
    """
    _validate_learners(data, learners)
    run = _TrainingRun(data, learners, stop_together, hooks)
    if journal:
        settings = [
            replace(learner.settings, iterations=1, schedules={})
            for learner in learners
        ]
        learner_specs = [
            (learner.name, learner.objective.name, dict(learner.validation))
            for learner in learners
        ]
        run.resume(
            IterationJournal(
                data.blocks.sparkSession,
                journal,
                f"{learner_specs} with {settings} on {data.fingerprint()}",
            )
        )
    while run.active:
        run.iterate()
    return [booster.fit(run.progress.best_iteration) for booster in run.boosters]


class _TrainingRun:
    """The state of one training run. All ``active`` boosters have completed the same number of iterations."""

    def __init__(
        self,
        data: TrainingSet,
        learners: Sequence[Learner],
        stop_together: bool,
        hooks: Sequence[Hook],
    ) -> None:
        self.data = data
        self.together = stop_together
        self.hooks = hooks
        self.boosters = [
            _Booster(data, learner, f"model_{index}")
            for index, learner in enumerate(learners)
        ]
        self.active = self.boosters
        self.progress = TrainingState()
        self.journal: IterationJournal | None = None
        label_sums = data.sum(
            _chain_generators(
                [booster.so_far().label_sums for booster in self.boosters]
            )
        )
        for booster in self.boosters:
            booster.start_from(label_sums)

    def resume(self, journal: IterationJournal) -> None:
        self.journal, boosters_by_name = journal, {
            booster.learner.name: booster for booster in self.boosters
        }
        for entry in journal.entries():
            results = list(map(EvaluationResult._make, entry["measured"]))
            for result in results:
                boosters_by_name[result.model_name].note(result)
            for name, step in entry["steps"].items():
                boosters_by_name[name].restore_step(step)
            self.active = [boosters_by_name[name] for name in entry["steps"]]
            self.progress = TrainingState(
                self.progress.iteration + 1,
                self.progress.history + results,
                entry["changes"],
            )

    def iterate(self) -> None:
        """Evaluate the previous iteration, then grow the next trees for the learners that are still active.

        Metrics are aggregated in the first job of the next iteration, unless they could stop training before it starts.
        """
        self._checkpoint()
        aggregators = {
            booster: booster.gauge()
            for booster in self.active
            if booster.grown or booster.learner.measure_start
        }
        metric_fns = [agg.sums for agg in aggregators.values() if agg.metrics]
        history_offset = len(self.progress.history)
        if self.hooks or any(booster.is_stale for booster in self.active):
            self._judge(
                aggregators,
                self.data.sum(_chain_generators(metric_fns)) if metric_fns else {},
            )
            growth = self._start()
        else:
            growth = self._start()
            self._judge(aggregators, growth.advance(self._growers(), metric_fns))
        growth.complete(self._growers())
        for booster in self.active:
            booster.keep_step()
        if self.journal and self.active:
            steps = {
                booster.learner.name: booster.last_step() for booster in self.active
            }
            entry = {
                "measured": self.progress.history[history_offset:],
                "steps": steps,
                "changes": self.progress.changes,
            }
            self.journal.add(self.progress.iteration, entry)

    def _judge(
        self,
        aggregators: Mapping[_Booster, MetricAggregator],
        sums: Mapping[str, np.ndarray],
    ) -> None:
        self.progress.history += [
            result
            for booster, agg in aggregators.items()
            for result in booster.record(agg, sums)
        ]
        if self.together:
            _share_mean_curves(self.active)
        if self.active[0].grown:
            run_hooks(self.hooks, self.progress, before=False)
        self.active = [
            booster
            for booster in self.active
            if not (self.progress.is_stopped or booster.should_stop())
        ]

    def _start(self) -> Growth:
        if self.active:
            self.progress.iteration += 1
            run_hooks(self.hooks, self.progress, before=True)
        self.active = [] if self.progress.is_stopped else self.active
        steps = [
            booster.next_step(self.progress.changes)
            for booster in self.active
            if not booster.is_complete
        ]
        return Growth(
            _prepare_iteration_rows(self.data, steps),
            _chain_generators([step.tree_inputs for step in steps]),
        )

    def _growers(self) -> dict[str, TreeGrower]:
        return {
            name: grower
            for booster in self.active
            for name, grower in booster.growers.items()
        }

    def _checkpoint(self) -> None:
        if any(booster.needs_checkpoint for booster in self.active):
            self.data.store(
                {booster.key: booster.so_far().scores for booster in self.active}
            )
            for booster in self.active:
                booster.stored_weights = list(booster.weights)


def _validate_learners(data: TrainingSet, learners: Sequence[Learner]) -> None:
    if len({learner.name for learner in learners}) < len(learners):
        raise ValueError("learners need different names")
    for learner in learners:
        settings = learner.settings
        base_model = learner.continues
        dense_features = data.bins.names
        if isinstance(learner.objective, (PairwiseRanking, LambdaRank)):
            if "group" not in data.columns or settings.top_gradient_share:
                raise ValueError(
                    "a ranking model is fitted on rows with groups, and without gradient sampling"
                )
            if isinstance(learner.objective, PairwiseRanking) and len(learners) > 1:
                raise ValueError("a model with the pairwise loss is fitted alone")
        if unknown_features := {*settings.directions, *settings.gain_factors} - set(
            dense_features
        ):
            raise ValueError(
                f"settings name features that the training set lacks: {sorted(unknown_features)}"
            )
        if base_model and (
            "start" not in data.columns
            or not (data.sparse or base_model.feature_names == dense_features)
        ):
            raise ValueError(
                "to continue a model, the training set needs its features and its raw scores"
            )


def _prepare_iteration_rows(
    data: TrainingSet, steps: Sequence[Step]
) -> PartitionedRows:
    """Return the input rows for an iteration, with the group-level statistics that ranking objectives need."""
    objective = steps[0].model.objective if steps else None
    if isinstance(objective, PairwiseRanking):
        join_keys = ["group", "label"]
        sums = data.partial_sums(
            join_keys, ["rising", "falling"], steps[0].model.ranking_terms
        )
        return data.joined_with(objective.rivals(sums), join_keys)
    rankers = [
        step.model for step in steps if isinstance(step.model.objective, LambdaRank)
    ]
    if not rankers or data.is_one_block:
        return data.rows

    def map_boundary_groups(
        rows: PartitionedRows,
        ranking_fn: Callable[[BlockRanking, pa.Array], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        def process_block(batch: Batch) -> pa.Table:
            groups = get_boundary_groups(batch)
            boundary_rows = batch.where(
                pc.is_in(batch.column("group"), groups).to_numpy(zero_copy_only=False)
            )
            return pa.concat_tables(
                [
                    ranking_fn(model.standings(boundary_rows), groups)
                    for model in rankers
                ]
            )

        return rows.map(
            process_block, StructType([data.schema["group"], *TOP_K_SCHEMA, *schema])
        )

    rows_with_top_k = data.with_notes(
        select_global_top_k(
            map_boundary_groups(data.rows, BlockRanking.candidates, CANDIDATES_SCHEMA)
        )
    )
    return data.with_notes(
        sum_partial_lambdas(
            map_boundary_groups(
                rows_with_top_k, BlockRanking.pulls_on_leaders, LAMBDAS_SCHEMA
            )
        )
    )


def _share_mean_curves(boosters: Sequence[_Booster]) -> None:
    curve_names = dict.fromkeys(name for booster in boosters for name in booster.curves)
    mean_curves = {
        name: np.mean([b.curves[name] for b in boosters if name in b.curves], axis=0)
        for name in curve_names
    }
    for booster in boosters:
        booster.deciding_curves = mean_curves


def _score_datasets(
    data: TrainingSet, model: ModelState, datasets: Mapping[str, int | None]
) -> DataFrame:
    """Return the rows of the given datasets with ``score`` and ``dataset`` (name) columns added."""
    part = col("part")
    is_training = ~part.isin(list(model.held_out))
    name_exprs = [
        when(is_training if part_id is None else part == part_id, name)
        for name, part_id in datasets.items()
    ]
    scored_df = data.with_value("score", model.first_score)()
    return scored_df.withColumn("dataset", coalesce(*name_exprs)).dropna(
        subset="dataset"
    )


def _chain_generators(functions: Sequence[Callable]) -> Callable:
    return lambda *args: (item for function in functions for item in function(*args))


class _Booster:
    """One learner's training state between passes, including the trees and weight of each iteration."""

    def __init__(self, data: TrainingSet, learner: Learner, key: str) -> None:
        self.data = data
        self.learner = learner
        self.key = key
        self.metrics = list(
            filter(None, [learner.objective.metric])
            if learner.metrics is None
            else learner.metrics
        )
        self.random = np.random.default_rng(
            [learner.settings.seed, zlib.crc32(learner.name.encode())]
        )
        self.constant = np.zeros(learner.objective.outputs)
        self.grown: list[list[np.ndarray]] = []
        self.weights: list[float] = []
        self.stored_weights: list[float] = []
        self.history: list[EvaluationResult] = []
        # Early stopping curves keyed by (validation set, metric), signed so that lower is better.
        self.curves: dict[tuple[str, str], list[float]] = {}
        self.deciding_curves: Mapping[tuple[str, str], Sequence[float]] = self.curves
        # State of the current iteration.
        self.settings, self.stream = learner.settings, 0
        self.step: Step | None = None
        self.growers: dict[str, TreeGrower] = {}
        self.dropped: list[int] = []
        self.last_weights: Callable[[], DataFrame] | None = None

    @property
    def is_complete(self) -> bool:
        return len(self.grown) >= self.learner.settings.iterations

    @property
    def needs_checkpoint(self) -> bool:
        threshold = max(
            CHECKPOINT_TREES, CHECKPOINT_ITERATIONS * self.learner.objective.outputs
        )
        return len(self.so_far().changes) >= threshold and not self.is_complete

    def deciding_best(self) -> tuple[tuple[str, str], int]:
        """Return the key and best iteration of the first curve to trigger early stopping, or else of the first curve."""
        if not self.deciding_curves:
            raise ValueError(
                f"{self.learner.name} cannot stop early without a metric and validation rows"
            )
        best_iterations = [
            (name, int(np.argmin(curve)) + 1)
            for name, curve in self.deciding_curves.items()
        ]
        plateaued = [
            best
            for best in best_iterations
            if len(self.grown) - best[1] >= self.learner.settings.patience
        ]
        return (
            plateaued[0] if plateaued and not self.is_complete else best_iterations[0]
        )

    @property
    def is_stale(self) -> bool:
        """Whether early stopping patience is exhausted, based on the iterations evaluated so far."""
        patience = self.learner.settings.patience
        curves = self.deciding_curves.values()
        return bool(patience) and any(
            len(self.grown) - np.argmin(curve) > patience for curve in curves
        )

    def should_stop(self) -> bool:
        patience = self.learner.settings.patience
        num_completed = len(self.grown)
        return self.is_complete or bool(
            patience
            and num_completed
            and num_completed - self.deciding_best()[1] >= patience
        )

    def start_from(self, label_sums: Mapping[str, np.ndarray]) -> None:
        objective = self.learner.objective
        invalid_count, total_weight, *target_sums = label_sums.get(self.key, [0, 0])
        if invalid_count:
            raise ValueError(
                f"{invalid_count:.0f} rows have a label that the {objective.name} objective cannot fit"
            )
        if total_weight > 0 and "start" not in self.data.columns:
            self.constant = objective.best_constant(
                np.array(target_sums) / total_weight
            )

    def so_far(self, without: Sequence[int] = ()) -> ModelState:
        weights = np.array(self.weights)
        weights[list(without)] = 0
        weights[: len(self.stored_weights)] -= self.stored_weights
        changed_iterations = [
            (weight, trees)
            for weight, trees in zip(weights.tolist(), self.grown)
            if weight
        ]
        changes = [
            (output, weight, nodes)
            for weight, trees in changed_iterations
            for output, nodes in enumerate(trees)
        ]
        held_out = list(self.learner.validation.values())
        return ModelState(
            self.key, self.learner.objective, held_out, self.constant, changes
        )

    def next_step(self, overrides: Mapping[str, object]) -> Step:
        """Sample the rows, features and dropped trees for the next iteration."""
        num_completed = len(self.grown)
        self.settings = settings = replace(
            self.learner.settings.at(num_completed + 1), **overrides
        )
        self.stream = (
            self.stream
            if num_completed % settings.resample_every
            else int(self.random.integers(1 << 62))
        )
        self.dropped = np.flatnonzero(
            self.random.random(num_completed) < settings.dropout
        ).tolist()
        self.step = Step(
            self.so_far(without=self.dropped), settings.row_share, self.stream
        )
        if settings.top_gradient_share:
            self.step = self.step.keeping_top(
                settings.top_gradient_share, self.data.rows
            )
        self.growers = {
            name: TreeGrower(self.data.bins, settings, self.random)
            for name in self.step.tree_names
        }
        return self.step

    def keep_step(self) -> None:
        self._add(
            [grower.nodes for grower in self.growers.values()],
            self.settings.learning_rate,
            self.dropped,
        )
        self.growers = {}
        self.last_weights = self.data.with_value(
            "sample_weight", self.step.sample_weights
        )

    def last_step(self) -> dict:
        """Return the last iteration as a JSON-serializable dict for ``restore_step``."""
        sampling_state = {
            "dropped": self.dropped,
            "stream": self.stream,
            "random": self.random.bit_generator.state,
        }
        return {
            "trees": list(map(nodes_to_json, self.grown[-1])),
            "rate": self.settings.learning_rate,
            **sampling_state,
        }

    def restore_step(self, step: Mapping) -> None:
        self._add(
            list(map(nodes_from_json, step["trees"])), step["rate"], step["dropped"]
        )
        self.stream, self.random.bit_generator.state = step["stream"], step["random"]

    def _add(
        self, trees: list[np.ndarray], learning_rate: float, dropped: Sequence[int]
    ) -> None:
        """Append an iteration, normalizing new and dropped tree weights as in DART (Rashmi and Gilad-Bachrach 2015)."""
        normalizer = len(dropped) + 1
        for iteration in dropped:
            self.weights[iteration] *= (normalizer - 1) / normalizer
        self.weights.append(learning_rate / normalizer)
        self.grown.append(trees)

    def gauge(self) -> MetricAggregator:
        datasets = ({TRAINING: None} if self.learner.measure_training else {}) | dict(
            self.learner.validation
        )
        return MetricAggregator(
            self.so_far(),
            datasets,
            [metric for metric in self.metrics if isinstance(metric, RowMetric)],
        )

    def record(
        self, aggregator: MetricAggregator, sums: Mapping[str, np.ndarray]
    ) -> list[EvaluationResult]:
        values = {
            dataset: aggregator.read(sums, dataset) for dataset in aggregator.datasets
        }
        for metric in self.metrics:
            if isinstance(metric, TableMetric) and metric.of_scorings:
                for dataset_index, value in metric.of_scorings(
                    self.data.rows, aggregator.scorings
                ).items():
                    values[list(aggregator.datasets)[dataset_index]][
                        metric.name
                    ] = value
            elif isinstance(metric, TableMetric):
                for row in metric.measure(
                    _score_datasets(self.data, aggregator.model, aggregator.datasets),
                    ["dataset"],
                ).collect():
                    values[row.dataset][metric.name] = row.metric_value
        results = [
            EvaluationResult(
                self.learner.name, len(self.grown), dataset, metric.name, float(value)
            )
            for dataset, metric in product(aggregator.datasets, self.metrics)
            if (value := values[dataset].get(metric.name)) is not None
        ]
        for result in results:
            log.info("%s [%d] %s %s: %.6g", *result)
            self.note(result)
        return results

    def note(self, result: EvaluationResult) -> None:
        self.history.append(result)
        monitored_metrics = (
            self.metrics[:1]
            if self.learner.settings.first_metric_only
            else self.metrics
        )
        signs = {
            metric.name: -1 if metric.higher_better else 1
            for metric in monitored_metrics
        }
        if (
            result.iteration
            and result.dataset in self.learner.validation
            and result.metric in signs
        ):
            self.curves.setdefault((result.dataset, result.metric), []).append(
                signs[result.metric] * result.metric_value
            )

    def fit(self, hook_best_iteration: int | None) -> FitResult:
        learner, model, iteration_offset = self.learner, self._new_model(), 0
        if base_model := learner.continues:
            feature_names = list(
                dict.fromkeys([*base_model.feature_names, *model.feature_names])
            )
            base_trees, model = base_model.widened(
                feature_names
            ).used_trees, model.widened(feature_names)
            iteration_offset = base_trees[-1].iteration if base_trees else 0
            new_trees = [
                replace(tree, iteration=iteration_offset + tree.iteration)
                for tree in model.trees
            ]
            model = replace(model, trees=(*base_trees, *new_trees))
        stopped_by, best = (
            self.deciding_best()
            if learner.settings.patience and self.grown
            else (None, None)
        )
        best = hook_best_iteration or best
        history = [
            result._replace(iteration=iteration_offset + result.iteration)
            for result in self.history
        ]
        return FitResult(
            replace(model, best_iteration=best and iteration_offset + best),
            history,
            self.last_weights,
            stopped_by,
        )

    def _new_model(self) -> Model:
        """Build a model from the grown trees. Sparse features are listed only if a split uses them."""
        objective = self.learner.objective
        bins = self.data.bins
        trees = []
        for index, (weight, iteration_trees) in enumerate(
            zip(self.weights, self.grown)
        ):
            for output, nodes in enumerate(iteration_trees):
                # Saved models have no separate intercept, so the base scores are added to the first trees.
                values = weight * nodes["value"] + (
                    self.constant[output] if index == 0 else 0
                )
                trees.append(
                    Tree(
                        index + 1, output, weight, resolve_bin_thresholds(nodes, bins)
                    ).with_values(values)
                )
        num_dense = len(bins.names)
        split_features = [tree.nodes["feature"] for tree in trees]
        used_sparse = sorted(
            {
                feature - num_dense
                for features in split_features
                for feature in features[features >= num_dense].tolist()
            }
        )
        for features in split_features if used_sparse else ():
            features[:] = np.where(
                features < num_dense,
                features,
                num_dense + np.searchsorted(used_sparse, features - num_dense),
            )
        feature_names = (
            *bins.names,
            *(self.data.sparse.names_at(used_sparse) if used_sparse else ()),
        )
        return Model(
            self.learner.name,
            objective.name,
            objective.outputs,
            feature_names,
            tuple(trees),
        )
