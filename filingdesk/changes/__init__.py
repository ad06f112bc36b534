"""Apply the change data capture (CDC) log to the items and explain its effect on reports.

Each change identifies an item and either carries its full post-update values or marks it
``deleted``. Changes may arrive late or more than once. They are ordered by ``changed_at`` and
``change_id``, and all of them follow the export.
"""
