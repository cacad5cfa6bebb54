"""Report tests with hand-computed expected rows. All names, addresses and emails are fictitious."""
