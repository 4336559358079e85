"""Sources and sinks: CSV exports, JDBC databases, document collections, LIBSVM text."""
