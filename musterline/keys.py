"""Key columns. Ids and names are scoped to a tenant, so every key starts with ``tenant_id``."""

TENANT_KEY = ["tenant_id"]
PERSON_KEY = ["tenant_id", "person_id"]
UNIT_KEY = ["tenant_id", "unit_id"]
GROUP_KEY = ["tenant_id", "group_id"]
GROUP_NAME_KEY = ["tenant_id", "group_name"]
CATEGORY_KEY = ["tenant_id", "category_id"]
STATUS_KEY = ["tenant_id", "status_id"]
FIELD_KEY = ["tenant_id", "field_id"]
OPTION_KEY = ["tenant_id", "option_id"]
MEMBER_KEY = ["tenant_id", "person_id", "group_id"]
DAY_KEY = ["tenant_id", "meet_date"]
MEETING_KEY = ["tenant_id", "meet_date", "group_id"]
PERSON_DAY_KEY = ["tenant_id", "meet_date", "person_id"]
UNIT_DAY_KEY = ["tenant_id", "meet_date", "unit_id"]
MARK_KEY = ["tenant_id", "meet_date", "person_id", "group_id"]

# Sentinel group_id for an attendance mark recorded against the person's unit rather than a group.
UNIT_LEVEL = 0
