"""Tests for decision tree training queries: tree invariants and held-out accuracy."""

import json
import math
import re

import numpy as np
import pandas as pd
import pytest

from basketwood import census
from basketwood.functions.numbers import PADDED_NUMBER_PATTERN
from basketwood.plans import shared_sql, streams, training
from basketwood.plans.loading_sql import SPARSE_ENTRIES
from tests.greedy_tree import greedy_predictions
from tests.support import run_sql


def read_census_table(data_dir, records_sql):
    """Read records indexed by id, filling missing numeric features with 0 and text with '?'."""
    number = shared_sql.number
    exprs = [
        f"coalesce({number(name)}, 0) AS {name}" for name in census.NUMERIC_FEATURES
    ]
    exprs += [f"coalesce({name}, '?') AS {name}" for name in census.TEXT_FEATURES]
    statement = (
        f"SELECT * REPLACE ({', '.join(exprs)}) FROM ({records_sql}) ORDER BY id"
    )
    return run_sql(data_dir, statement).df().set_index("id")


def read_line_records(data_dir):
    """Parse raw CSV lines with the expected column count, keeping the source file name."""
    lines = pd.read_parquet(f"{data_dir}/census_lines.parquet").dropna(subset="line")
    lines = lines[(lines.line != census.HEADER) & (lines.line.str.count(",") == 14)]
    fields = lines.line.str.split(",", expand=True).set_axis(census.COLUMNS, axis=1)
    return fields.mask(fields == "").assign(file_name=lines.file_name)


def as_number(cell):
    is_number = re.fullmatch(PADDED_NUMBER_PATTERN, str(cell)) and math.isfinite(
        float(cell)
    )
    return float(cell) if is_number else math.nan


def infer_column_types(records, label=census.LABEL):
    """Return the typed table and the names of its categorical features.

    A feature is numeric if it has fewer than two distinct non-numeric values.
    """
    numeric = records[list(census.COLUMNS)].map(as_number)
    text_cols = [
        name for name in numeric if records[name][numeric[name].isna()].nunique() >= 2
    ]
    table = numeric.fillna(0).assign(
        **records[list({*text_cols, census.LABEL})].fillna("?")
    )
    return table, [name for name in text_cols if name != label]


def match_rule(table, rule, listed=r"\((.*)\)", comma=", "):
    """Return a boolean mask of the rows that satisfy every condition in the rule text."""
    mask = np.ones(len(table), bool)
    for condition in filter(None, rule.split(" and ")):
        if threshold_match := re.fullmatch(r"(.*?) (<=|>) (\S+)", condition):
            name, op, threshold = threshold_match.groups()
            mask &= (table[name].to_numpy() <= float(threshold)) == (op == "<=")
        else:
            name, op, categories = re.fullmatch(
                rf"(\w+) (in|not in) {listed}", condition
            ).groups()
            mask &= table[name].isin(categories.split(comma)).to_numpy() == (op == "in")
    return mask


def build_census_features(
    table, label=census.LABEL, categorical_names=(*census.TEXT_FEATURES, "income")
):
    """Return the feature matrix (all non-label census columns) and its categorical indices."""
    names = [name for name in census.COLUMNS if name != label]
    categorical = [i for i, name in enumerate(names) if name in categorical_names]
    columns = [
        pd.factorize(table[name].fillna("?"))[0] if i in categorical else table[name]
        for i, name in enumerate(names)
    ]
    return np.column_stack(columns), categorical


def read_numeric_examples(data_dir):
    statement = f"WITH {shared_sql.NUMERIC_EXAMPLES} FROM encoded WHERE label IN (0, 1) ORDER BY id"
    table = run_sql(data_dir, statement).df().set_index("id")
    return table.label, np.stack(table.features)


def read_sparse_examples(data_dir):
    entries = run_sql(data_dir, SPARSE_ENTRIES).df().query("label in (0, 1)")
    features = entries.pivot(
        index="line_id", columns="feature", values="feature_value"
    ).fillna(0)
    return entries.groupby("line_id").label.first(), features


def by_key(df):
    table = df.toPandas()
    return table.set_index(table.columns[0], verify_integrity=True).sort_index()


def check_split_and_leaves(scored, features):
    assert set(scored.side) == {"train", "test"}
    assert abs((scored.side == "train").mean() - 0.7) <= 2 / math.sqrt(len(scored))
    assert scored.leaf.nunique() <= 32
    assert scored.groupby([row.tobytes() for row in features]).leaf.nunique().max() == 1
    assert scored.groupby("leaf").predicted.nunique().max() == 1


def check_leaf_classes(scored, label_col):
    for _, rows in scored[scored.side == "train"].groupby("leaf"):
        class_probs = rows[label_col].value_counts(normalize=True)
        assert class_probs[rows.predicted.iloc[0]] == class_probs.max()
        if "probability" in rows:
            assert rows.probability.to_numpy() == pytest.approx(class_probs.max())


def check_error(predicted, baseline, actual, margin=0.02):
    error = np.mean(predicted != actual)
    baseline_error = np.mean(baseline != actual)
    assert error <= baseline_error + margin + 1.5 / math.sqrt(len(actual))


def check_classifier(scored, label_col, labels, features, categorical=()):
    assert scored[label_col].to_dict() == labels.to_dict()
    check_split_and_leaves(scored, features)
    check_leaf_classes(scored, label_col)
    test_mask = (scored.side == "test").to_numpy()
    labels = labels.to_numpy()
    baseline = greedy_predictions(features, labels, ~test_mask, categorical)
    check_error(scored.predicted[test_mask], baseline[test_mask], labels[test_mask])


def test_numeric_tree(spark, medium_tables):
    scored = by_key(training.numeric_csv_tree_job(spark, medium_tables))
    check_classifier(scored, "label", *read_numeric_examples(medium_tables))


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_sparse_tree(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labels, features = read_sparse_examples(data_dir)
    scored = by_key(training.sparse_tree_job(spark, data_dir))
    check_classifier(scored, "label", labels, features.to_numpy())


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_tree_from_raw_csv(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    table = read_census_table(data_dir, shared_sql.LINE_RECORDS).dropna(subset="income")
    scored = by_key(training.census_tree_job(spark, data_dir))
    if tables == "medium_tables":
        check_classifier(scored, "actual", table.income, *build_census_features(table))
    else:
        assert scored.actual.to_dict() == table.income.to_dict()
        check_leaf_classes(scored, "actual")


def test_multiclass_tree(spark, medium_tables):
    table = read_census_table(
        medium_tables, f"{shared_sql.RECORDS} WHERE occupation IS NOT NULL"
    )
    scored = by_key(training.multiclass_tree(spark, medium_tables))
    check_classifier(
        scored, "actual", table.occupation, *build_census_features(table, "occupation")
    )


def test_regression_tree(spark, medium_tables):
    records_sql = (
        f"{shared_sql.RECORDS} WHERE ({shared_sql.number('hoursperweek')}) IS NOT NULL"
    )
    table = read_census_table(medium_tables, records_sql)
    features, categorical = build_census_features(table, "hoursperweek")
    scored = by_key(training.regression_tree(spark, medium_tables))
    assert scored.label.to_dict() == table.hoursperweek.to_dict()
    check_split_and_leaves(scored, features)
    test_mask = (scored.side == "test").to_numpy()
    labels = scored.label.to_numpy()
    means = scored[~test_mask].groupby("leaf")[["label", "predicted"]].mean()
    assert means.predicted.to_numpy() == pytest.approx(means.label.to_numpy())

    baseline = greedy_predictions(
        features, labels, ~test_mask, categorical, regression=True
    )
    residuals = [
        (predictions - labels)[test_mask]
        for predictions in (scored.predicted, baseline)
    ]
    rmse, baseline_rmse = np.sqrt(np.mean(np.square(residuals), axis=1))
    assert rmse <= baseline_rmse * (1.05 + 4 / math.sqrt(test_mask.sum()))


def test_embedding_tree(spark, awkward_tables):
    valid_embeddings_sql = """
        FROM embeddings
        WHERE label IS NOT NULL AND len(embedding) = 64
              AND len(list_filter(embedding, lambda value: isfinite(value))) = 64
        ORDER BY vec_id"""
    table = run_sql(awkward_tables, valid_embeddings_sql).df().set_index("vec_id")
    features = np.stack(table.embedding)
    scored = by_key(training.embedding_tree(spark, awkward_tables))
    assert scored.label.to_dict() == table.label.to_dict()
    check_split_and_leaves(scored, features)
    check_leaf_classes(scored, "label")

    train_mask = (scored.side == "train").to_numpy()
    labels = table.label.to_numpy()

    def compute_gini(leaves):
        counts = pd.crosstab(leaves[train_mask], labels[train_mask]).to_numpy()
        return (
            1 - ((counts**2).sum(axis=1) / counts.sum(axis=1)).sum() / train_mask.sum()
        )

    root_gini = compute_gini(np.zeros(len(labels)))
    baseline_gini = compute_gini(
        greedy_predictions(features, labels, train_mask, as_leaves=True)
    )
    assert (
        root_gini - compute_gini(scored.leaf.to_numpy())
        >= (root_gini - baseline_gini) / 3
    )


def check_named_nodes(table, listed, categorical_names=census.TEXT_FEATURES):
    """Route rows through a heap-indexed tree and check its node statistics and training error."""
    nodes = {row.node: row for row in listed}
    predicted = pd.Series("", table.index)

    def visit(node_id, rows):
        node = nodes.pop(node_id)
        class_probs = rows.income.value_counts(normalize=True)
        assert node_id < 64 and node.records == len(rows) > 0
        assert (
            class_probs[node.predicted]
            == class_probs.max()
            == pytest.approx(node.probability)
        )
        if node.column_name is None:
            assert node.threshold is None and node.left_categories is None
            predicted[rows.index] = node.predicted
            return
        if node.column_name not in categorical_names:
            left_mask = rows[node.column_name] <= node.threshold
        else:
            left_mask = rows[node.column_name].isin(json.loads(node.left_categories))
        visit(2 * node_id, rows[left_mask])
        visit(2 * node_id + 1, rows[~left_mask])

    visit(1, table)
    assert not nodes
    features, categorical = build_census_features(
        table, categorical_names=categorical_names
    )
    labels = table.income.to_numpy()
    baseline = greedy_predictions(
        features, labels, np.ones(len(table), bool), categorical
    )
    check_error(predicted, baseline, labels)


def test_node_statistics_match_routed_rows(spark, medium_tables):
    table = read_census_table(medium_tables, shared_sql.LABELLED_RECORDS)
    check_named_nodes(table, training.mixed_tree_nodes(spark, medium_tables).collect())


def test_trains_one_tree_per_file(spark, medium_tables):
    nodes = training.trees_per_file_job(spark, medium_tables).collect()
    files = (
        read_line_records(medium_tables).dropna(subset="income").groupby("file_name")
    )
    assert {node.file_name for node in nodes} == files.groups.keys() and len(files) > 1
    for name, records in files:
        table, categorical = infer_column_types(records)
        check_named_nodes(
            table, [node for node in nodes if node.file_name == name], categorical
        )


def test_regression_rules_partition_records(spark, medium_tables):
    records = read_line_records(medium_tables)
    records = records[records.hoursperweek.map(as_number).notna()]
    table, categorical_names = infer_column_types(records, "hoursperweek")
    labels = table.hoursperweek.to_numpy()
    predicted = np.full(len(table), np.nan)
    for rule in training.csv_regression_rules_job(spark, medium_tables).collect():
        mask = match_rule(table, rule.rule_text)
        assert np.isnan(predicted[mask]).all() and rule.records == mask.sum() > 0
        assert rule.predicted == pytest.approx(labels[mask].mean())
        predicted[mask] = rule.predicted
    features, categorical = build_census_features(
        table, "hoursperweek", categorical_names
    )
    train_mask = np.ones(len(table), bool)
    baseline = greedy_predictions(
        features, labels, train_mask, categorical, regression=True
    )
    rmse, baseline_rmse = np.sqrt(
        np.mean(np.square([predicted - labels, baseline - labels]), axis=1)
    )
    assert rmse <= baseline_rmse * (1.05 + 4 / math.sqrt(len(table)))


def test_leaf_rules_with_unnamed_features(spark, medium_tables):
    rules = training.numeric_leaf_rules(spark, medium_tables).collect()
    examples = {
        "numeric": read_numeric_examples(medium_tables),
        "sparse": read_sparse_examples(medium_tables),
    }
    for source, (labels, features) in examples.items():
        table = pd.DataFrame(features).rename(columns=lambda i: f"feature {i:.0f}")
        labels = labels.to_numpy()
        predicted = np.full(len(table), -1)
        for rule in (rule for rule in rules if rule.source == source):
            mask = match_rule(table, rule.rule_text)
            assert (predicted[mask] == -1).all() and rule.records == mask.sum() > 0
            assert (
                0.5
                <= rule.probability
                == pytest.approx(np.mean(labels[mask] == rule.predicted))
            )
            predicted[mask] = rule.predicted
        assert predicted.min() >= 0
        check_error(
            predicted,
            greedy_predictions(table.to_numpy(), labels, predicted >= 0),
            labels,
        )


def test_tree_listing_matches_record_counts_and_majority_classes(spark, medium_tables):
    table, _ = infer_column_types(
        read_line_records(medium_tables).dropna(subset="income")
    )
    lines = sorted(training.tree_listing(spark, medium_tables).collect())
    stack = [table]
    assert [line.line_no for line in lines] == list(range(1, len(lines) + 1))
    for _, line, row_count in lines:
        del stack[line.count("\t") + 1 :]
        rows = stack[-1]
        if branch := re.fullmatch(
            r"\t*(?:If \(feature (.*)|Else \(feature (.*) )\)", line
        ):
            stack.append(
                rows[match_rule(rows, branch[1] or branch[2], listed="(.*)", comma=",")]
            )
        else:
            assert line.lstrip("\t").removeprefix("Predict ") in set(rows.income.mode())
        assert row_count == len(stack[-1]) > 0
    assert sum(row_count for _, line, row_count in lines if "Predict" in line) == len(
        table
    )


def test_published_tree_scores_csv_lines_and_stream_requests(spark, medium_tables):
    scored = training.train_publish_score_job(spark, medium_tables).toPandas()
    scored = scored.set_index(["source", "row_id"], verify_integrity=True).sort_index()
    statements = {"csv": shared_sql.LINE_RECORDS, "stream": shared_sql.REQUESTS}
    table = pd.concat(
        {
            name: read_census_table(medium_tables, sql)
            for name, sql in statements.items()
        }
    )
    assert (
        list(scored.index) == list(table.index) and not scored.trained["stream"].any()
    )
    scored = scored.assign(
        actual=table.income.values, side=np.where(scored.trained, "train", "test")
    )
    check_leaf_classes(scored, "actual")
    assert (
        scored.leaf.nunique()
        == len(scored.groupby(["leaf", "predicted", "probability"]))
        <= 32
    )

    has_label = scored.actual.notna().to_numpy()
    scored, (features, categorical) = scored[has_label], build_census_features(
        table[has_label]
    )
    train_mask = scored.trained["csv"]
    assert abs(train_mask.mean() - 0.7) <= 2 / math.sqrt(len(train_mask))
    baseline = greedy_predictions(
        features, scored.actual.values, scored.trained.values, categorical
    )
    for _, rows in scored.assign(best=baseline)[~scored.trained].groupby("source"):
        check_error(rows.predicted, rows.best, rows.actual, margin=0.03)


def test_imputes_missing_values_with_leaf_mode(spark, medium_tables):
    table = (
        read_census_table(medium_tables, shared_sql.RECORDS)
        .replace("n/a", "?")
        .assign(income="")
    )
    imputed = training.missing_cell_fill_job(spark, medium_tables).toPandas()
    assert len(imputed) == len(table) * len(census.TEXT_FEATURES)
    for name, rows in (
        imputed.set_index("record_id").sort_index().groupby("column_name")
    ):
        known = ~rows.was_missing
        actual = table[name].to_numpy()
        assert (known == (actual != "?")).all() and (rows.filled == actual)[known].all()
        counts = pd.crosstab(rows.leaf[known], rows.filled[known])
        assert rows.leaf.nunique() == len(counts) <= 32
        for leaf, filled in rows[~known].groupby("leaf").filled.unique().items():
            assert counts.loc[leaf, filled].tolist() == [counts.loc[leaf].max()]
        features, categorical = build_census_features(table, name)
        baseline = greedy_predictions(features, actual, known.to_numpy(), categorical)
        check_error(
            rows.leaf.map(counts.idxmax(axis=1))[known],
            baseline[known],
            actual[known],
            0.03,
        )


def test_reloaded_model_predictions_match_original(spark, medium_tables):
    records = read_census_table(medium_tables, shared_sql.LABELLED_RECORDS)
    requests = read_census_table(medium_tables, shared_sql.REQUESTS)
    scored = by_key(training.model_save_reload_job(spark, medium_tables))
    assert list(scored.index) == list(requests.index)
    assert scored.predicted.equals(scored.reloaded_predicted)
    assert scored.probability.equals(scored.reloaded_probability)
    assert len(scored.drop_duplicates()) <= 32

    labelled = requests.dropna(subset="income")
    combined = pd.concat([records, labelled])
    train_mask = np.arange(len(combined)) < len(records)
    features, categorical = build_census_features(combined)
    baseline = greedy_predictions(
        features, combined.income.to_numpy(), train_mask, categorical
    )
    check_error(
        scored.predicted[labelled.index],
        baseline[~train_mask],
        labelled.income,
        margin=0.03,
    )


def test_cross_validation(spark, medium_tables):
    labels, features = read_numeric_examples(medium_tables)
    trials = training.depth_cross_validation(spark, medium_tables).toPandas()
    assert len(trials) == len(trials.groupby(["max_depth", "fold"])) == 12
    best_depth = trials.groupby("max_depth").wrong.sum().idxmin()
    assert trials.chosen.equals(trials.max_depth == best_depth)
    for trial in trials.itertuples():
        test_mask = labels.index % 3 == trial.fold
        assert (trial.train_rows, trial.test_rows) == (
            (~test_mask).sum(),
            test_mask.sum(),
        )
        baseline = greedy_predictions(
            features, labels.to_numpy(), ~test_mask, depth=trial.max_depth
        )
        baseline_error = np.mean((baseline != labels)[test_mask])
        assert abs(trial.test_error - baseline_error) <= 0.02 + 1.5 / math.sqrt(
            trial.test_rows
        )


def test_monthly_retraining(spark, medium_tables):
    statement = f"""
        WITH {shared_sql.encoding_ctes(shared_sql.REQUESTS)}
        SELECT id, strftime(received_at, '%Y-%m-01') AS month, income, features
        FROM records JOIN encoded USING (id) ORDER BY id"""
    table = run_sql(medium_tables, statement).df().set_index("id")
    scored = by_key(streams.stream_tree_retraining(spark, medium_tables))
    later_requests = table[table.month > table.month.min()]
    assert scored.model_month.astype(str).to_dict() == later_requests.month.to_dict()

    labelled = table.dropna(subset="income")
    baseline = []
    categorical = [census.FEATURES.index(name) for name in census.TEXT_FEATURES]
    for month, rows in scored.groupby(later_requests.month):
        train_mask = (labelled.month < month).to_numpy()
        assert set(rows.train_rows) == {train_mask.sum()}
        assert (
            rows.leaf.nunique() <= 32
            and rows.groupby("leaf").predicted.nunique().max() == 1
        )
        features = np.stack(labelled.features)
        labels = labelled.income.to_numpy()
        predictions = greedy_predictions(features, labels, train_mask, categorical)
        baseline.append(pd.Series(predictions, labelled.index)[labelled.month == month])
    baseline = pd.concat(baseline)
    check_error(
        scored.predicted[baseline.index],
        baseline,
        labelled.income[baseline.index],
        margin=0.03,
    )
