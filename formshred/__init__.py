"""formshred: shred self-describing XML forms into tables with Spark.

Forms held in table columns or landed as files are parsed across the
cluster into a record hierarchy (``xml_record``), a field-value table
(``xml_attribute``) and a quarantine of unparseable rows
(``xml_parse_error``). Validation, profiling and reporting jobs run over
those stored tables; reporting views are declared as short pivot specs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
