"""Column -> Column building blocks."""

from sightline.functions.arrays import (
    count_elements,
    count_gathered,
    gather_field,
    join_list,
    nth,
    remainder_ratio,
    render_list,
    split_to_columns,
)
from sightline.functions.flags import flag_member, flag_non_empty, flag_prefix, flag_substring
from sightline.functions.keys import key_after_colon, key_id, key_type, ref_id
from sightline.functions.text import (
    clean_description,
    clean_directions,
    delete_chars,
    digits_only,
    first_word,
    parse_coordinate,
    parse_decimal,
    squash_space,
    strip_brackets,
    strip_escapes,
    strip_noise,
    strip_quotes,
)

__all__ = [
    "count_elements",
    "parse_coordinate",
    "split_to_columns",
    "strip_brackets",
    "clean_description",
    "clean_directions",
    "count_gathered",
    "delete_chars",
    "digits_only",
    "first_word",
    "flag_member",
    "flag_non_empty",
    "flag_prefix",
    "flag_substring",
    "gather_field",
    "join_list",
    "key_after_colon",
    "key_id",
    "key_type",
    "nth",
    "parse_decimal",
    "ref_id",
    "remainder_ratio",
    "render_list",
    "squash_space",
    "strip_escapes",
    "strip_noise",
    "strip_quotes",
]
