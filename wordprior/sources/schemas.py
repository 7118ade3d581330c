"""Input table schemas."""

# Raw corpus lines as ingested; ``value`` holds the line text.
LINES = "line_id bigint, source string, loaded_at timestamp, value string"

# Unlabelled documents, one row per delivery. Edits and redeliveries reuse the ``doc_id``.
DELIVERIES = "doc_id bigint, source string, created_at timestamp, received_at timestamp, text string"

# Human annotations of delivered documents; ``label`` is null if the document was skipped.
ANNOTATIONS = "doc_id bigint, label string, labeled_at timestamp"

# Editor corrections to training lines; ``kind`` is ``relabel`` or ``withdraw``.
CORRECTIONS = "change_id bigint, line_id bigint, kind string, new_label string, changed_at timestamp"

# Reference table of classes, with each one's parent group and misclassification cost.
CATALOG = "label string, topic_group string, miss_cost int"
