-- Epochs trained and final loss and mAP per model.
SELECT model_name, count(DISTINCT epoch) AS epochs, arg_max(loss, step) AS final_loss, arg_max(mAP, step) AS final_map FROM training_log GROUP BY model_name
