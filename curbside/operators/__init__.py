"""DataFrame -> DataFrame operators over citations, citation lines, records and text."""
