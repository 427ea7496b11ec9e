SELECT * FROM streamed_outputs
