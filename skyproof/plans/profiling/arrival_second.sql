-- received_at in whole Unix seconds.
(epoch_us(received_at) // 1000000)
