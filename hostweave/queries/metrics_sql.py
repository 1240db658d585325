"""DuckDB SQL equivalents of the evaluation metric queries for logged runs."""

_SCORED_NODES = """
assessed AS (
    SELECT *, logit_1 - logit_0 AS score, (logit_1 > logit_0)::INT AS prediction,
           greatest(logit_0, logit_1) - if(y = 1, logit_1, logit_0) + ln(1 + exp(-abs(score))) AS loss
    FROM run_logits WHERE y IN (0, 1) AND isfinite(logit_0) AND isfinite(logit_1)
),
tested AS (SELECT * FROM assessed WHERE split_name = 'test')"""


def _precision_recall_f1_sql(pos_label: str) -> str:
    true_pos, predicted_pos, actual_pos = (
        f"count(*) FILTER ({condition})"
        for condition in (
            f"y = {pos_label} AND prediction = y",
            f"prediction = {pos_label}",
            f"y = {pos_label}",
        )
    )
    return f"""{true_pos} / greatest({predicted_pos}, 1) AS "precision", {true_pos} / greatest({actual_pos}, 1) AS recall,
       2 * {true_pos} / greatest({predicted_pos} + {actual_pos}, 1) AS f1"""


PREDICT_CLASSES = """
SELECT run_name, node_id, split_name, y, 1 / (1 + exp(-score)) AS probability, (score > 0)::INT AS prediction
FROM (SELECT *, if(isfinite(logit_0) AND isfinite(logit_1), logit_1 - logit_0, NULL) AS score FROM run_logits)"""

SPLIT_METRICS = f"""
WITH {_SCORED_NODES}
SELECT run_name, split_name, count(*) AS nodes, avg(loss) AS loss, sum(weight * loss) / sum(weight) AS weighted_loss,
       avg((y = prediction)::INT) AS accuracy, {_precision_recall_f1_sql("1")}
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY run_name, y) AS weight FROM assessed) GROUP BY run_name, split_name"""

ROC_AUC = f"""
WITH {_SCORED_NODES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_name, split_name ORDER BY score)
              + (count(*) OVER (PARTITION BY run_name, split_name, score) - 1) / 2 AS midrank
    FROM assessed
)
SELECT run_name, split_name, count(*) FILTER (y = 1) AS positives, count(*) FILTER (y = 0) AS negatives,
       if(positives * negatives = 0, 0,
          (sum(midrank * y) - positives * (positives + 1) / 2) / (positives * negatives)) AS roc_auc
FROM ranked GROUP BY run_name, split_name"""

CONFUSION_MATRIX = f"""
WITH {_SCORED_NODES},
grid AS (SELECT DISTINCT run_name, unnest([0, 0, 1, 1]) AS y, unnest([0, 1, 0, 1]) AS prediction FROM tested)
SELECT run_name, y, prediction, count(node_id) AS nodes
FROM grid LEFT JOIN tested USING (run_name, y, prediction) GROUP BY run_name, y, prediction"""

CLASSIFICATION_REPORT = f"""
WITH {_SCORED_NODES},
classes AS (
    SELECT run_name, class::VARCHAR AS report_row, {_precision_recall_f1_sql("class")}, count(*) FILTER (y = class) AS support,
           avg((y = prediction)::INT) AS accuracy
    FROM tested JOIN (SELECT DISTINCT run_name, unnest([y, prediction]) AS class FROM tested) USING (run_name)
    GROUP BY run_name, class
)
SELECT * FROM classes
UNION ALL
SELECT run_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_name
UNION ALL
SELECT run_name, 'weighted avg', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_name"""
