SELECT frame_id, market, channel, seq, verdict FROM ${judged_frames}
