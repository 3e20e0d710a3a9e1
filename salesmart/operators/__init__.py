"""DataFrame-to-DataFrame steps: typing, publishing, joins, audits and reports."""
