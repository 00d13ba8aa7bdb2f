SELECT seq, text FROM texts WHERE kind = 'message'
