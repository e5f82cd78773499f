"""DataFrame -> DataFrame operators of the share pipeline and its reports."""
