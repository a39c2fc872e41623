"""Readers for form payloads, landed files and stored shredded tables."""

from formshred.sources.tables import read_table, table_path
from formshred.sources.payloads import scan_payload_tables, payload_bytes
from formshred.sources.files import scan_xml_files, scan_xml_directory

__all__ = [
    "read_table",
    "table_path",
    "scan_payload_tables",
    "payload_bytes",
    "scan_xml_files",
    "scan_xml_directory",
]
