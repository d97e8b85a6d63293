"""Fixed vocabularies of the flow data model.

These values define the wire format, the state-flag layout and the class
names; saved models and stored verdicts depend on them, so they never change
at run time.
"""

from __future__ import annotations

# Keys of a wire message (JSON), in wire order.
WIRE_KEYS = ["SrcAddr", "DstAddr", "SrcMac", "DstMac", "Sport", "Dport", "State", "Proto", "SrcRate", "DstRate"]

# Our column names for the same ten fields, in the same order.
FLOW_FIELDS = [
    "src_addr", "dst_addr", "src_mac", "dst_mac", "src_port", "dst_port", "state", "proto", "src_rate", "dst_rate",
]
TEXT_FIELDS = FLOW_FIELDS[:8]
RATE_FIELDS = FLOW_FIELDS[8:]

# Connection-state characters, one flag each, case-sensitive, in slot order.
STATE_ALPHABET = ["E", "S", "C", "P", "D", "R", "O", "N", "X", "f", "Q", "s", "T", "I", "F"]

# The thirteen flags that survive in the saved models, in their order: names were
# case-insensitive there, so lower-case s and upper-case F won over their twins.
LEGACY_STATE_ALPHABET = ["E", "s", "C", "P", "D", "R", "O", "N", "X", "F", "Q", "T", "I"]

# Class ids 0-9 and their names; any non-zero class is an attack.
CLASS_NAMES = [
    "normal", "syn_flooding", "ack_flooding", "host_bruteforce", "http_flooding",
    "udp_flooding", "arp_spoofing", "port_scanning", "scan_os", "scan_host_discovery",
]

# Keys of an extended sensor record (JSON), in record order; all text, plus an integer label.
EXTENDED_KEYS = [
    "saddr", "daddr", "smac", "dmac", "sport", "dport", "state", "proto", "dur", "srate", "drate",
    "swin", "dwin", "smeansz", "dmeansz", "sttl", "dttl", "shops", "dhops",
]

# The eleven numeric measures of an extended record and the names they train under.
EXTENDED_MEASURES = {
    "dur": "dur",
    "srate": "src_rate",
    "drate": "dst_rate",
    "swin": "src_win",
    "dwin": "dst_win",
    "smeansz": "s_mean_pkt_sz",
    "dmeansz": "d_mean_pkt_sz",
    "sttl": "s_ttl",
    "dttl": "d_ttl",
    "shops": "s_hops",
    "dhops": "d_hops",
}

# Columns of a stored verdict, in store order.
VERDICT_COLUMNS = [
    "flow_id", "zone", "ts", "src_addr", "dst_addr", "src_mac", "dst_mac", "src_port", "dst_port",
    "state", "proto", "src_rate", "dst_rate", "probability", "prediction",
]

# Columns shown by the dashboard's conversation table.
CONVERSATION_COLUMNS = ["flow_id", "src_addr", "dst_addr", "src_mac", "dst_mac", "attack_name", "probability"]


def flag_name(char: str) -> str:
    """Column name of the flag for one state character: flag_uc_s, flag_lc_s, ..."""
    return f"flag_{'uc' if char.isupper() else 'lc'}_{char.lower()}"


def legacy_flag_name(char: str) -> str:
    """Column name of a flag in the thirteen-flag layout: flag_s, flag_f, ..."""
    return f"flag_{char.lower()}"


FLAG_COLUMNS = [flag_name(c) for c in STATE_ALPHABET]
LEGACY_FLAG_COLUMNS = [legacy_flag_name(c) for c in LEGACY_STATE_ALPHABET]
