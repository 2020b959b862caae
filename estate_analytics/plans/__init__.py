"""The agency's reports and calculations, one function per query."""
