"""DuckDB reference queries for the ``feedback`` reports."""

SUBMITTED_AT_EXPR = (
    "strftime(make_timestamp(epoch_us(submitted_at)), '%Y-%m-%d %H:%M:%S') AS datetime"
)

STORED_FEEDBACK = f"SELECT email, feedback, {SUBMITTED_AT_EXPR} FROM feedback_posts"

SUBMISSION_TIMES = f"SELECT post_id, {SUBMITTED_AT_EXPR} FROM feedback_posts"

COMBINED_TEXTS = """
SELECT post_id, email || ' ' || feedback AS combined, 'Received: ' || feedback AS receipt FROM feedback_posts
"""

ALL_PICKUPS = "SELECT * FROM pickups"

ORDERS_SNAPSHOT = "SELECT * FROM orders ORDER BY o_orderkey LIMIT 100"
