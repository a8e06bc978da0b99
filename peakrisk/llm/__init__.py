"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication, tokenization and archiving.

All operators follow three conventions. Null text is treated as an empty string. Duplicate rows get no special
handling unless documented otherwise. An output column overwrites any input column with the same name; other input
columns never cause conflicts, regardless of their names.
"""

from peakrisk import errors
from peakrisk.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(errors.__name__)
