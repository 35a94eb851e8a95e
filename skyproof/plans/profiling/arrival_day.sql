-- The UTC day of received_at.
make_timestamp(epoch_us(received_at))::DATE
