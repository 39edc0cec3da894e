"""Frozen parameters of the enrichment.

The ids below are master-data codes. They differ between installations, so
they are parameters with the production values as defaults.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class EnrichConfig:
    # Dig-zone ranges: range item type, start/end shot measure kinds and the
    # measure attribute that names the zone.
    range_item_type: int = 19
    start_shot_kind: int = 35
    end_shot_kind: int = 36
    zone_measure_attr: int = 7

    # Location unit types.
    ore_block_types: tuple[int, ...] = (4,)
    stockpile_types: tuple[int, ...] = (6, 7)
    hopper_types: tuple[int, ...] = (20,)
    crusher_type: int = 8
    hopper_type: int = 20
    ac_stockpile_types: tuple[int, ...] = (33, 41)
    opf_types: tuple[int, ...] = (12, 13, 28)
    # Unit types a destination may resolve to.
    dest_types: tuple[int, ...] = (5, 6, 7, 12, 13, 20, 28, 33)
    # Unit types counted as stockpiles in balance reports.
    balance_stockpile_types: tuple[int, ...] = (6, 7, 33, 41)

    # Equipment: the comment that holds the feed's number and the equipment
    # type attribute that holds the equipment class.
    feed_comment_id: int = 1
    equipment_class_attr: int = 1

    # Output vocabulary (target label) attribute ids and names.
    target_source_category_attr: int = 1
    target_class_attr: int = 7
    target_zone_attr: int = 14
    target_ore_waste_attr: int = 15
    unit_category_attr_name: str = "designated category"
    source_category_attr_name: str = "source category"
    dest_category_attr_name: str = "destination category"

    # Ore spotting: feed site (folded), matrix site (folded), block-name
    # delimiter, the token that carries the material code and its length.
    spot_site: str = "granite creek"
    spot_matrix_site: str = "gc"
    token_delimiter: str = "_"
    code_token: int = 4
    code_length: int = 2
    # Spotted codes that always mean waste (folded).
    waste_codes: tuple[str, ...] = ("ws", "su")

    # Reporting scenarios set from the feed's active flag.
    inactive_scenario: int = 6
    active_scenario: int = 1

    # Stockpile alias delimiter and the lineage key prefix.
    alias_delimiter: str = "~"
    source_key_prefix: str = "ODS Trucking "

    # Shift day: shift 1 runs [day_start_hour, night_start_hour), shift 2 the rest,
    # and the shift date is the date of (time - day_start_hour).
    day_start_hour: int = 6
    night_start_hour: int = 18

    # Shot numbers are looked up on this many leading characters.
    shot_lookup_chars: int = 5

    # A prepared dimension is broadcast only when its rows take at most this many
    # bytes; larger ones are joined with a shuffle.
    broadcast_bytes: int = 96 << 20


DEFAULT_CONFIG = EnrichConfig()
