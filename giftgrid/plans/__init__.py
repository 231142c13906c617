"""The fundraising analyses, one function per report."""
