SELECT quote, outcome FROM ${noon_standings}
