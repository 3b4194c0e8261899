"""Train the models that predict a loan's repayment day."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duecast.features.repayments import aggregate_repay_totals
from duecast.functions.repayment import CLASS_COUNT
from duecast.jobs.split import SEED, VALIDATION
from duecast.operators.encoding import CategoryEncoder
from duecast.operators.joins import salted_join
from duecast.operators.snapshots import get_latest_raw_profiles
from duecast.sources.book import TEST, LoanBook
from duecast.sources.folders import store
from duecast.sources.models import ModelStore
from duecast.trees.boosting import Learner, fit_boosted_models
from duecast.trees.dataset import TrainingSet, holdout_part
from duecast.trees.model import Model
from duecast.trees.objectives import Softmax
from duecast.trees.settings import TreeSettings
from duecast.trees.sparse import SparseFeatures

# Most day classes are rare, so their leaves have tiny hessians and would overfit immediately without L2 regularization.
REPAY_DAY_SETTINGS = TreeSettings(
    iterations=1000,
    patience=10,
    learning_rate=0.2,
    max_depth=3,
    max_leaves=10,
    min_leaf_rows=20,
    row_share=0.4,
    feature_share=0.4,
    l2=10.0,
    seed=SEED,
)

ENSEMBLE = ("day_a", "day_b")
CATEGORICAL_COLUMNS = ("gender", "id_province", "id_city")


def fit_repay_day(
    loans: DataFrame,
    features: Sequence[str],
    settings_by_model: Mapping[str, TreeSettings],
    output_dir: str,
    sparse: SparseFeatures | None = None,
    journal: str | None = None,
    postprocess: Callable[[Model], Model] = lambda model: model,
) -> ModelStore:
    """Fit 33-class models on the train subset, each with early stopping on its validation loss.

    All models use the first model's binning, and ``postprocess`` is applied to each before it is saved. An
    interrupted run resumes from the checkpoints in ``journal``, if given.
    """
    learners = [
        Learner(name, Softmax(CLASS_COUNT), settings)
        for name, settings in settings_by_model.items()
    ]
    labelled_df = loans.where(col("subset") != TEST)
    split_col = holdout_part(col("subset") == VALIDATION)
    binning = learners[0].settings.binning
    num_outputs = CLASS_COUNT * len(learners)
    with TrainingSet(
        labelled_df,
        features,
        "label",
        sparse=sparse,
        part=split_col,
        binning=binning,
        outputs=num_outputs,
    ) as dataset:
        results = fit_boosted_models(dataset, learners, journal=journal)
    history = [measurement for result in results for measurement in result.history]
    return ModelStore(loans.sparkSession, output_dir).save(
        [postprocess(result.model) for result in results], history
    )


def train_ensemble(
    book: LoanBook,
    loans: DataFrame,
    features: Sequence[str],
    output_dir: str,
    settings: TreeSettings = REPAY_DAY_SETTINGS,
    journal: str | None = None,
) -> DataFrame:
    """Add repayment totals and encoded profile columns to ``features``, then fit and save both ``ENSEMBLE`` models.

    The models sample different rows and features, and the second is regularized with a minimum leaf hessian and an
    L1 penalty, so their errors differ and partly cancel. Returns the saved loans, including the added columns.
    """
    profiles = get_latest_raw_profiles(book.profiles).select(
        "user_id", *CATEGORICAL_COLUMNS
    )
    encoded_df = CategoryEncoder.learn(
        profiles, CATEGORICAL_COLUMNS, f"{output_dir}/code_lists"
    ).encode(profiles, CATEGORICAL_COLUMNS)
    feature_dfs = [
        aggregate_repay_totals(book.instalments),
        encoded_df.drop(*CATEGORICAL_COLUMNS),
    ]
    extra_features = [
        column for df in feature_dfs for column in df.columns if column != "user_id"
    ]
    loans = store(salted_join(loans, feature_dfs, ["user_id"]), f"{output_dir}/loans")
    settings_by_model = dict(
        zip(ENSEMBLE, [settings, replace(settings, min_leaf_hessian=1.0, l1=1.0)])
    )
    fit_repay_day(
        loans,
        [*features, *extra_features],
        settings_by_model,
        output_dir,
        journal=journal,
    )
    return loans
