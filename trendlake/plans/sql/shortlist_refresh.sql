SELECT quote, as_of AS timestamp, average, target, confidence FROM ${noon_standings} WHERE outcome = 'passed'
