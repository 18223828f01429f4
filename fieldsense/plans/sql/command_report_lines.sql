-- Dashboard line of every command.
SELECT id,
       'Device id: ' || coalesce(device_id, 'null') || ', status: ' || coalesce(status, 'null')
       || ', pinToActivate: ' || coalesce(pin_to_activate, 'null')
       || ', activationDate: ' || coalesce(CAST(epoch_ms(activation_date) AS VARCHAR), 'null')
       || ', length: ' || coalesce(CAST(length AS VARCHAR), 'null') AS line
FROM actuations
